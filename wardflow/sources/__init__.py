"""Data sources and sinks: the extract, delimited files, the warehouse and shared scratch storage."""
