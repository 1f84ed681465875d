WITH relevant_pages AS (
    SELECT query_id, doc_id, true AS is_relevant
    FROM relevance_votes
    WHERE query_id IN (SELECT query_id FROM search_requests)
    GROUP BY query_id, doc_id
    HAVING count(*) FILTER (relevant) > count(*) FILTER (NOT relevant)
), picks AS (
    SELECT 'cosine' AS method, query_id, doc_id FROM disambiguate
    UNION ALL
    SELECT 'squared_norm', query_id, doc_id FROM best_candidate
    UNION ALL
    SELECT 'within_topic', query_id, doc_id FROM rank_within_topic WHERE rank = 1
), counts AS (
    SELECT
        method,
        (SELECT count(DISTINCT query_id) FROM relevant_pages) AS n_judged,
        count(query_id) AS n_answered,
        count(is_relevant) AS n_correct
    FROM (VALUES ('cosine'), ('squared_norm'), ('within_topic')) AS methods (method)
    LEFT JOIN (SELECT * FROM picks SEMI JOIN relevant_pages USING (query_id)) USING (method)
    LEFT JOIN relevant_pages USING (query_id, doc_id)
    GROUP BY method
)
SELECT
    *,
    n_correct / nullif(n_judged, 0) AS hit_rate,
    n_correct / nullif(n_answered, 0) AS answered_hit_rate
FROM counts
