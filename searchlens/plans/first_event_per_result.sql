SELECT searchId, productId, min(recordedAt) AS firstAt, count(*)::BIGINT AS events
FROM interactions WHERE eventType = 'ProductClick' AND searchId IS NOT NULL AND productId IS NOT NULL
GROUP BY ALL
