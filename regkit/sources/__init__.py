"""Readers and writers: catalog tables, delivery lines, metadata JSON, datasets, chunks."""
