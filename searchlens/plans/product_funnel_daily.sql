SELECT CAST(recordedAt AS DATE) AS "date", productId,
       count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE isViewed)::BIGINT AS viewed,
       count(*) FILTER (WHERE isClicked)::BIGINT AS clicked,
       count(*) FILTER (WHERE isAddedToCart)::BIGINT AS addedToCart,
       count(*) FILTER (WHERE isPurchased)::BIGINT AS purchased
FROM enriched WHERE productId IS NOT NULL AND recordedAt IS NOT NULL GROUP BY ALL
