, rows AS (
    SELECT *, date_trunc('day', min(recordedAt) OVER (PARTITION BY searchId)) AS window_start
    FROM enriched WHERE recordedAt IS NOT NULL AND searchId IS NOT NULL AND "rank" IS NOT NULL
),
product AS (
    SELECT window_start, productId,
           coalesce((count(*) FILTER (WHERE isViewed AND isClicked)) / nullif(count(*) FILTER (WHERE isViewed), 0), 0.0) AS ctr
    FROM rows WHERE productId IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT r.searchId, r.window_start, r."rank", coalesce(p.ctr, 0.0) AS rel
    FROM rows r LEFT JOIN product p ON p.window_start = r.window_start AND p.productId = r.productId
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY searchId ORDER BY rel DESC, "rank") AS pos FROM gains
),
per_search AS (
    SELECT searchId, min(window_start) AS window_start,
           sum(rel / log2("rank" + 1)) AS dcg, sum(rel / log2(pos + 1)) AS idcg
    FROM ranked GROUP BY searchId
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end,
       count(*)::BIGINT AS searches,
       count(*) FILTER (WHERE idcg > 0)::BIGINT AS scored,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg END) AS ndcg
FROM per_search GROUP BY ALL
