SELECT id, results, recordedAt, userId, pageType, appVersion, query
FROM typed WHERE eventType = 'ProductSearch' AND results = 0
