, lines AS (
    SELECT source_file, line_no,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM legacy_event_lines
)
SELECT source_file, line_no, j ->> 'id' AS id, j ->> 'searchId' AS searchId, j ->> 'productId' AS productId,
       CASE WHEN regexp_full_match(j ->> 'recordedAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
            THEN timezone('UTC', try_cast(j ->> 'recordedAt' AS TIMESTAMPTZ)) END AS recordedAt,
       j ->> 'userId' AS userId
FROM lines WHERE j ->> 'type' = 'ProductClick'
