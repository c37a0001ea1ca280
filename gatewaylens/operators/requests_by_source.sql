SELECT source, CAST(COUNT(*) AS BIGINT) AS "count"
FROM usage_requests GROUP BY source
ORDER BY "count" DESC, source
