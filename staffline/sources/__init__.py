"""Readers and writers: declared table schemas, CSV exchange, the holiday calendar."""
