SELECT * REPLACE ({'text': header} AS header, {'text': summary} AS summary, {'text': details} AS details)
FROM enrich_with_keywords
