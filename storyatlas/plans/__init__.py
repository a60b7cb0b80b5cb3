"""Idempotent batch jobs. Each composes operators and commits its output to a directory."""
