"""Readers and writers: tables, the CSV archive, the message feed and job outputs."""
