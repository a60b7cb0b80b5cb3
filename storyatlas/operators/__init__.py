"""DataFrame transformations.

Operators identify articles by the ``article_id`` column. It must be unique and may have any orderable
type: a number for stored articles, or a struct of file or message and record number for scanned ones.
"""
