"""Readers and writers: tables, topic records, CSV and JSON files, price lists."""
