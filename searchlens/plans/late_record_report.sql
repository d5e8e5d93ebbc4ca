, d AS (
    SELECT CAST(recordedAt AS DATE) AS "date",
           (epoch_us(ts) - epoch_us(recordedAt)) / 1e6 AS delay
    FROM envelopes WHERE recordedAt IS NOT NULL
)
SELECT "date",
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE delay > 60)::BIGINT AS late,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS veryLate,
       (count(*) FILTER (WHERE delay > 60)) / count(*) AS lateShare,
       max(delay) AS maxDelaySeconds
FROM d GROUP BY ALL
