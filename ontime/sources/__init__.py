"""Readers and writers: given tables, CSV exports, JSON lines, topics and keyed tables."""
