"""Operators that turn a web crawl into training data for language models.

The rest of the library does not depend on this package. Operators that add columns overwrite
existing columns of the same name and leave all other columns unchanged.
Invalid UTF-8 bytes in text are read as U+FFFD.
"""
