SELECT id, searchId, productId, "rank", recordedAt, userId, pageType, appVersion
FROM typed WHERE eventType = 'ProductResult'
