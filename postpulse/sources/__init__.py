"""Readers and writers: declared schemas, tables, the topic store and the post table."""
