"""Readers and writers: the raw archive, the clean table and the extract service."""
