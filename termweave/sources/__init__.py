"""Readers and writers: record logs, uploads, stop words."""
