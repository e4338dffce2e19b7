"""Readers and writers: landed tables, raw JSON landing and processed stages."""
