"""Aggregate reports on enriched articles, for editors and word list maintainers."""
