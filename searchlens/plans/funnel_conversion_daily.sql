, parts AS (
    SELECT CAST(recordedAt AS DATE) AS "date", pageType, 1 AS searches,
           0 AS results, 0 AS viewed, 0 AS clicked, 0 AS addedToCart, 0 AS purchased
    FROM searches
    UNION ALL
    SELECT CAST(recordedAt AS DATE), pageType, 0, 1, isViewed::INT, isClicked::INT, isAddedToCart::INT, isPurchased::INT
    FROM enriched WHERE recordedAt IS NOT NULL
)
SELECT "date", pageType,
       sum(searches)::BIGINT AS searches, sum(results)::BIGINT AS results, sum(viewed)::BIGINT AS viewed,
       sum(clicked)::BIGINT AS clicked, sum(addedToCart)::BIGINT AS addedToCart, sum(purchased)::BIGINT AS purchased
FROM parts GROUP BY ALL
