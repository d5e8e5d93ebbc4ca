, versions AS (
    SELECT DISTINCT user_id, country, signed_up_at, updated_at FROM shopper_profiles
),
ranked AS (
    SELECT *, nullif(upper(trim(country)), '') AS clean,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY updated_at DESC, nullif(upper(trim(country)), '') DESC NULLS LAST, signed_up_at DESC) AS rn,
           count(*) OVER (PARTITION BY user_id) AS versions
    FROM versions
)
SELECT user_id, clean AS country, timezone('UTC', signed_up_at) AS signed_up_at, timezone('UTC', updated_at) AS updated_at,
       versions::BIGINT AS versions
FROM ranked WHERE rn = 1
