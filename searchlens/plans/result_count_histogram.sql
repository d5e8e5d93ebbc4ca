SELECT CAST(recordedAt AS DATE) AS "date", results, count(*)::BIGINT AS searches
FROM searches GROUP BY ALL
