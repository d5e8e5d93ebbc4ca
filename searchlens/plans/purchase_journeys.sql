, bought AS (
    SELECT row_number() OVER () AS purchase, userId, recordedAt
    FROM (SELECT DISTINCT * FROM interactions)
    WHERE eventType = 'ProductPurchase' AND id IS NOT NULL AND recordedAt IS NOT NULL AND userId IS NOT NULL
),
touches AS (
    SELECT purchase, s.pageType,
           row_number() OVER (PARTITION BY purchase ORDER BY s.recordedAt, s.id, s.pageType NULLS FIRST) AS nth,
           count(*) OVER (PARTITION BY purchase) AS n
    FROM bought b JOIN searches s
      ON s.userId = b.userId AND s.recordedAt BETWEEN b.recordedAt - INTERVAL 7 DAY AND b.recordedAt
    WHERE s.id IN (SELECT searchId FROM enriched WHERE isClicked AND searchId IS NOT NULL)
)
SELECT pageType, count(DISTINCT purchase)::BIGINT AS touched, count(*) FILTER (nth = 1)::BIGINT AS firstTouches,
       count(*) FILTER (nth = n)::BIGINT AS lastTouches, sum(1 / n)::DOUBLE AS credit
FROM touches
GROUP BY pageType
