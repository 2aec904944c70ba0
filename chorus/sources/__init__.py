"""Readers and writers: the landed tables and the text formats jobs exchange."""
