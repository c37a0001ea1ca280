WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT 'Input (prompt)' AS "Type", CAST(COALESCE(SUM(prompt_tokens), 0) AS BIGINT) AS "Tokens" FROM r
UNION ALL
SELECT 'Output (completion)' AS "Type", CAST(COALESCE(SUM(completion_tokens), 0) AS BIGINT) AS "Tokens" FROM r
