"""Readers and writers: declared-schema table reads, partition-replacing writes, streams."""
