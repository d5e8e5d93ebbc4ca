SELECT CAST(recordedAt AS DATE) AS "date",
       count(*) FILTER (WHERE isAddedToCart)::BIGINT AS carted,
       count(*) FILTER (WHERE isAddedToCart AND NOT isPurchased)::BIGINT AS abandoned,
       CASE WHEN count(*) FILTER (WHERE isAddedToCart) > 0
            THEN (count(*) FILTER (WHERE isAddedToCart AND NOT isPurchased)) / (count(*) FILTER (WHERE isAddedToCart)) END
            AS abandonmentRate
FROM enriched WHERE recordedAt IS NOT NULL GROUP BY ALL
