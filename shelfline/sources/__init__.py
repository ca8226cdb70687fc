"""Readers and writers: the raw dump and the catalog store."""
