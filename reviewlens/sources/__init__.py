"""Readers and writers: named tables, feed records, rating pages, CSV files."""
