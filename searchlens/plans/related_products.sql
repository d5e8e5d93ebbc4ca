, clicked AS (
    SELECT DISTINCT searchId, productId FROM enriched WHERE isClicked
),
own AS (
    SELECT productId, count(*) AS n FROM clicked GROUP BY ALL
),
pairs AS (
    SELECT a.productId AS x, b.productId AS y, count(*) AS together
    FROM clicked a JOIN clicked b ON a.searchId = b.searchId AND a.productId <> b.productId GROUP BY ALL
),
ranked AS (
    SELECT x, y, together, a.n AS a, b.n AS b, row_number() OVER (PARTITION BY x ORDER BY together DESC, b.n, y) AS r
    FROM pairs JOIN own a ON a.productId = x JOIN own b ON b.productId = y
)
SELECT x AS productId, r::INTEGER AS "rank", y AS relatedProductId, together::BIGINT AS together, together / sqrt(a::DOUBLE * b) AS similarity
FROM ranked WHERE r <= 10
