SELECT form, first(lemma ORDER BY length(lemma), lemma) AS lemma FROM lemmas GROUP BY form
