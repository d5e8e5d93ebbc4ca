SELECT time_bucket(INTERVAL 1 MINUTE, recordedAt) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, recordedAt) + INTERVAL 1 MINUTE AS window_end,
       eventType,
       count(*)::BIGINT AS "count"
FROM envelopes WHERE recordedAt IS NOT NULL
GROUP BY ALL
