SELECT time_bucket(INTERVAL 1 MINUTE, recordedAt) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, recordedAt) + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS "count"
FROM typed WHERE eventType = 'ProductSearch' AND results = 0 AND recordedAt IS NOT NULL
GROUP BY ALL
