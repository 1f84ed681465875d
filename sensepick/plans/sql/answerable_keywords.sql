SELECT keyword FROM keyword_senses
UNION
SELECT title FROM first_with_title WHERE NOT is_ambiguous
