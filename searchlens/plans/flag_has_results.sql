SELECT id, results, recordedAt, results <> 0 AS hasResults
FROM typed WHERE eventType = 'ProductSearch'
