"""Change data capture (CDC) jobs that validate row changes and load them into downstream tables."""
