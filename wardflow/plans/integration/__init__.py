"""External scheduler integration: ingest its files into staging and load them into the hospital's tables."""
