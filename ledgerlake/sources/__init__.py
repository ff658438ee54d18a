"""Readers and writers: tables, topics, statement files and the JSON lake."""
