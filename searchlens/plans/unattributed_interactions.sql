, inter AS (
    SELECT DISTINCT id, eventType, searchId, productId, recordedAt FROM interactions WHERE id IS NOT NULL
),
cands AS (
    SELECT DISTINCT searchId, productId, recordedAt AS r FROM enriched WHERE recordedAt IS NOT NULL
),
judged AS (
    SELECT i.*,
           count(c.r) AS n,
           coalesce(bool_or(i.recordedAt BETWEEN c.r AND c.r + INTERVAL 1 MINUTE), false) AS credited,
           coalesce(bool_and(c.r > i.recordedAt), true) AS all_later
    FROM inter i LEFT JOIN cands c ON c.searchId = i.searchId AND c.productId = i.productId
    GROUP BY ALL
)
SELECT id, eventType, searchId, productId, recordedAt,
       CASE WHEN recordedAt IS NULL THEN 'no_time' WHEN n = 0 THEN 'no_result' WHEN all_later THEN 'early' ELSE 'late' END AS reason
FROM judged WHERE NOT credited
