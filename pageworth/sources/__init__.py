"""Readers and writers: explicit schemas at every boundary."""
