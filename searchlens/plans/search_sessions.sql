, ev AS (
    SELECT DISTINCT eventType, id, results, recordedAt, userId, query,
           CASE WHEN eventType = 'ProductSearch' THEN pageType END AS p, CASE WHEN eventType = 'ProductSearch' THEN appVersion END AS a,
           CASE WHEN eventType <> 'ProductSearch' THEN searchId END AS s, CASE WHEN eventType <> 'ProductSearch' THEN productId END AS pr
    FROM typed
    WHERE eventType IN ('ProductSearch', 'ProductView', 'ProductClick', 'ProductAddtoCart', 'ProductPurchase')
      AND id IS NOT NULL AND recordedAt IS NOT NULL AND userId IS NOT NULL
),
gaps AS (
    SELECT *, coalesce(recordedAt - lag(recordedAt) OVER (PARTITION BY userId ORDER BY recordedAt) > INTERVAL 30 MINUTE, true) AS opens FROM ev
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY userId ORDER BY recordedAt ROWS UNBOUNDED PRECEDING) AS n FROM gaps
)
SELECT userId, min(recordedAt) AS sessionStart, max(recordedAt) AS sessionEnd,
       count(*) FILTER (WHERE eventType = 'ProductSearch')::BIGINT AS searches,
       count(*) FILTER (WHERE eventType = 'ProductSearch' AND results = 0)::BIGINT AS zeroResultSearches,
       count(DISTINCT nullif(lower(trim(regexp_replace(query, '[ \t\r\n]+', ' ', 'g'), ' ')), '')) FILTER (WHERE eventType = 'ProductSearch')::BIGINT AS queries,
       count(*) FILTER (WHERE eventType = 'ProductView')::BIGINT AS views,
       count(*) FILTER (WHERE eventType = 'ProductClick')::BIGINT AS clicks,
       count(*) FILTER (WHERE eventType = 'ProductAddtoCart')::BIGINT AS carts,
       count(*) FILTER (WHERE eventType = 'ProductPurchase')::BIGINT AS purchases
FROM numbered GROUP BY userId, n
