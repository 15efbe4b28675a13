"""Readers and writers: the event table, dimension tables and the request log."""
