"""Readers and writers for raw CSV directories, lake tables, CSV exports and shared scratch space."""
