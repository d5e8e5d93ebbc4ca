, q AS (
    SELECT userId, nullif(lower(trim(regexp_replace(query, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS q
    FROM searches WHERE id IN (SELECT searchId FROM enriched WHERE isClicked AND searchId IS NOT NULL)
),
texts AS (
    SELECT q, count(*) AS n FROM q WHERE q IS NOT NULL GROUP BY q HAVING count(DISTINCT userId) >= 2
),
prefixes AS (
    SELECT q, n, array_to_string(list_slice(regexp_extract_all(q, '(?s).'), 1, i), '') AS p FROM texts, unnest(range(1, len(regexp_extract_all(q, '(?s).')) + 1)) AS t(i)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS r FROM prefixes
)
SELECT p AS prefix, r::INTEGER AS "rank", q AS suggestion, n::BIGINT AS searches FROM ranked WHERE r <= 10
