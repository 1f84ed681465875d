WITH RECURSIVE edges AS (
    SELECT DISTINCT doc_id AS source, target_doc_id AS target
    FROM explode_links
    WHERE target_doc_id != doc_id
), nodes AS (
    SELECT
        doc_id,
        (SELECT count(*) FROM edges WHERE target = doc_id) AS n_in,
        (SELECT count(*) FROM edges WHERE source = doc_id) AS n_out,
        count(*) OVER () AS n
    FROM drop_redirects
), ranks AS (
    SELECT 0 AS step, 1 / n AS pagerank, * FROM nodes
    UNION ALL
    SELECT
        step + 1,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(n_out = 0, pagerank, 0)) OVER () / n),
        doc_id, n_in, n_out, n
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(pagerank / n_out) AS inflow
        FROM ranks
        JOIN edges ON source = doc_id
        GROUP BY target
    ) ON target = doc_id
    WHERE step < 20
)
SELECT doc_id, pagerank, n_in, n_out
FROM ranks
WHERE step = 20
