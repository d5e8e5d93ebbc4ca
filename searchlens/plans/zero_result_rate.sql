SELECT date_trunc('day', recordedAt) AS window_start,
       date_trunc('day', recordedAt) + INTERVAL 1 DAY AS window_end,
       count(results)::BIGINT AS searches,
       count(*) FILTER (WHERE results = 0)::BIGINT AS zeroResultSearches,
       CASE WHEN count(results) > 0 THEN (count(*) FILTER (WHERE results = 0)) / count(results) END AS zeroResultRate
FROM searches GROUP BY ALL
