"""Readers and writers for tables, message streams, text files and durable job output."""
