SELECT topic, "partition",
       count(*)::BIGINT AS records,
       min("offset") AS firstOffset,
       max("offset") AS lastOffset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeatedOffsets,
       timezone('UTC', min("timestamp")) AS firstTimestamp,
       timezone('UTC', max("timestamp")) AS lastTimestamp
FROM event_log GROUP BY ALL
