SELECT CAST(recordedAt AS DATE) AS "date",
       count(*)::BIGINT AS searches,
       count(DISTINCT userId)::BIGINT AS searchers,
       count(*) FILTER (WHERE userId IS NULL)::BIGINT AS guestSearches
FROM searches GROUP BY ALL
