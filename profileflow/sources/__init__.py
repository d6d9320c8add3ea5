"""Readers and writers at the edges: landed tables, the message log, CSV files and HTTP."""
