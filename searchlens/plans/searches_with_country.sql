, versions AS (
    SELECT DISTINCT user_id, country, signed_up_at, updated_at FROM shopper_profiles
),
winners AS (
    SELECT user_id, updated_at, country FROM (
        SELECT user_id, updated_at, nullif(upper(trim(country)), '') AS country,
               row_number() OVER (PARTITION BY user_id, updated_at
                                  ORDER BY nullif(upper(trim(country)), '') DESC NULLS LAST, signed_up_at DESC) AS rn
        FROM versions
    ) WHERE rn = 1
),
s AS (SELECT DISTINCT id, userId, recordedAt FROM searches)
SELECT s.id, s.userId, s.recordedAt,
       (SELECT w.country FROM winners w WHERE w.user_id = s.userId AND w.updated_at <= s.recordedAt
        ORDER BY w.updated_at DESC LIMIT 1) AS country
FROM s
