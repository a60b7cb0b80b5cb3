SELECT doc, article_id, creation_date,
       unnest(['Header', 'Summary', 'Details']) AS section, unnest([0, 1, 2]) AS section_order,
       unnest([10, 5, 2]) AS section_weight, unnest([header, summary, body]) AS section_text
FROM news
