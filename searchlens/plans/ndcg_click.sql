, rows AS (
    SELECT *, min(recordedAt) OVER (PARTITION BY searchId) AS firstAt,
           CASE WHEN isViewed AND isClicked THEN 1.0 ELSE 0.0 END AS rel
    FROM enriched WHERE recordedAt IS NOT NULL AND searchId IS NOT NULL AND "rank" IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY searchId ORDER BY rel DESC, "rank") AS pos FROM rows
),
per_search AS (
    SELECT searchId, date_trunc('day', min(firstAt)) AS window_start,
           sum(rel / log2("rank" + 1)) AS dcg, sum(rel / log2(pos + 1)) AS idcg
    FROM ranked GROUP BY searchId
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end,
       count(*)::BIGINT AS searches,
       count(*) FILTER (WHERE idcg > 0)::BIGINT AS scored,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg END) AS ndcg
FROM per_search GROUP BY ALL
