SELECT date_trunc('day', recordedAt) AS window_start,
       date_trunc('day', recordedAt) + INTERVAL 1 DAY AS window_end,
       count(*)::BIGINT AS results,
       count(*) FILTER (WHERE isViewed)::BIGINT AS viewed,
       count(*) FILTER (WHERE isViewed AND isClicked)::BIGINT AS clicked,
       CASE WHEN count(*) FILTER (WHERE isViewed) > 0
            THEN (count(*) FILTER (WHERE isViewed AND isClicked)) / (count(*) FILTER (WHERE isViewed)) END AS ctr
FROM enriched WHERE recordedAt IS NOT NULL GROUP BY ALL
