, firsts AS (
    SELECT r.id, CAST(r.recordedAt AS DATE) AS "date",
           (epoch_us(min(i.recordedAt)) - epoch_us(r.recordedAt)) / 1e6 AS delay
    FROM results r JOIN interactions i
      ON i.eventType = 'ProductClick' AND i.searchId = r.searchId AND i.productId = r.productId
     AND i.recordedAt BETWEEN r.recordedAt AND r.recordedAt + INTERVAL 1 MINUTE
    GROUP BY r.id, r.recordedAt
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "date" ORDER BY delay) AS pos, count(*) OVER (PARTITION BY "date") AS n
    FROM firsts
)
SELECT "date", count(*)::BIGINT AS clickedResults, avg(delay) AS meanSeconds,
       max(delay) FILTER (WHERE pos = ceil(n * 0.5)) AS medianSeconds,
       max(delay) FILTER (WHERE pos = ceil(n * 0.9)) AS p90Seconds,
       max(delay) AS maxSeconds
FROM ranked GROUP BY "date"
