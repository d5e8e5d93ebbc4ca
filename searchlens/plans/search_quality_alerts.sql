, hourly AS (
    SELECT date_trunc('hour', recordedAt) AS h, pageType, 'zeroResultRate' AS metric, count(*) FILTER (WHERE results = 0) AS c, count(results) AS n
    FROM searches GROUP BY ALL
    UNION ALL
    SELECT date_trunc('hour', recordedAt), pageType, 'successRate', count(*) FILTER (WHERE successful), count(*)
    FROM flagged_searches GROUP BY ALL
    UNION ALL
    SELECT date_trunc('hour', recordedAt), pageType, 'ctr', count(*) FILTER (WHERE isViewed AND isClicked), count(*) FILTER (WHERE isViewed)
    FROM enriched WHERE recordedAt IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT a.h, a.pageType, a.metric, a.c, a.n, coalesce(sum(b.c), 0) AS cc, coalesce(sum(b.n), 0) AS nn
    FROM hourly a LEFT JOIN hourly b
      ON b.metric = a.metric AND b.pageType IS NOT DISTINCT FROM a.pageType AND b.h < a.h AND b.h >= a.h - INTERVAL 24 HOUR
    WHERE a.n > 0 GROUP BY ALL
),
tested AS (
    SELECT *, CASE WHEN nn > 0 AND c + cc > 0 AND c + cc < n + nn
        THEN (c / n - cc / nn) / sqrt((c + cc) / (n + nn) * (1 - (c + cc) / (n + nn)) * (1 / n + 1 / nn)) END AS z
    FROM compared
)
SELECT h AS "hour", pageType, metric, c::BIGINT AS numerator, n::BIGINT AS denominator, c / n AS rate,
       CASE WHEN nn > 0 THEN cc / nn END AS baselineRate, z, coalesce(abs(z) >= 3, false) AS alert
FROM tested
