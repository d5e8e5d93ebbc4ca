, q AS (
    SELECT *, nullif(lower(trim(regexp_replace(query, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS nq FROM flagged_searches
),
per AS (
    SELECT searchId, count(*) FILTER (WHERE isViewed) AS viewed, count(*) FILTER (WHERE isViewed AND isClicked) AS clicked
    FROM enriched WHERE searchId IS NOT NULL GROUP BY searchId
)
SELECT nq AS query,
       count(*)::BIGINT AS searches,
       count(results)::BIGINT AS knownSearches,
       count(*) FILTER (WHERE results = 0)::BIGINT AS zeroResultSearches,
       (count(*) FILTER (WHERE results = 0)) / nullif(count(results), 0) AS zeroResultRate,
       coalesce(sum(p.viewed), 0)::BIGINT AS viewed,
       coalesce(sum(p.clicked), 0)::BIGINT AS clicked,
       sum(p.clicked) / nullif(sum(p.viewed), 0) AS ctr,
       count(*) FILTER (WHERE successful)::BIGINT AS successful,
       (count(*) FILTER (WHERE successful)) / count(*) AS successRate
FROM q LEFT JOIN per p ON p.searchId = q.id
WHERE nq IS NOT NULL
GROUP BY nq
