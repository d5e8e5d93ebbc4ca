SELECT date_trunc('day', recordedAt) AS window_start,
       date_trunc('day', recordedAt) + INTERVAL 1 DAY AS window_end,
       count(*)::BIGINT AS searches,
       count(*) FILTER (WHERE successful)::BIGINT AS successful,
       (count(*) FILTER (WHERE successful)) / count(*) AS successRate
FROM flagged_searches GROUP BY ALL
