, base AS (
    SELECT DISTINCT id, recordedAt, results FROM typed WHERE eventType = 'ProductSearch' AND id IS NOT NULL
),
per AS (
    SELECT searchId AS id, count(*) AS resultEvents,
           count(*) FILTER (WHERE isViewed) AS viewed, count(*) FILTER (WHERE isClicked) AS clicked,
           count(*) FILTER (WHERE isAddedToCart) AS addedToCart, count(*) FILTER (WHERE isPurchased) AS purchased
    FROM enriched WHERE searchId IS NOT NULL GROUP BY searchId
)
SELECT b.id, b.recordedAt, b.results,
       coalesce(p.resultEvents, 0)::BIGINT AS resultEvents, coalesce(p.viewed, 0)::BIGINT AS viewed,
       coalesce(p.clicked, 0)::BIGINT AS clicked, coalesce(p.addedToCart, 0)::BIGINT AS addedToCart,
       coalesce(p.purchased, 0)::BIGINT AS purchased,
       b.recordedAt IS NOT NULL AND EXISTS (
           SELECT 1 FROM interactions i WHERE i.eventType = 'ProductPurchase' AND i.searchId = b.id
           AND i.recordedAt BETWEEN b.recordedAt AND b.recordedAt + INTERVAL 1 MINUTE) AS successful
FROM base b LEFT JOIN per p USING (id)
