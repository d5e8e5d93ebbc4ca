, counts AS (
    SELECT CAST(recordedAt AS DATE) AS "date", productId, count(*) AS clicks
    FROM enriched WHERE isClicked AND productId IS NOT NULL AND recordedAt IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "date" ORDER BY clicks DESC, productId) AS "rank" FROM counts
)
SELECT "date", "rank"::INTEGER AS "rank", productId, clicks::BIGINT AS clicks FROM ranked WHERE "rank" <= 10
