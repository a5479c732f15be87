"""Readers and writers: raw inputs with declared schemas, layer tables, text files, the catalog."""
