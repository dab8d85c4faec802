"""Readers and writers for the domain tables."""
from stockyard.sources.tables import Tables, read_table, conform, write_tables
