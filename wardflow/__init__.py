"""Spark batch and streaming jobs for a hospital group's back-office data."""
