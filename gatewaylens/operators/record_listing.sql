WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT date, "user", model, cost_usd, prompt_tokens, completion_tokens, turns, source,
       cache_hit, duration_s, session_id
FROM r
ORDER BY date DESC NULLS LAST, request_id,
         "user" NULLS LAST, model NULLS LAST, cost_usd NULLS LAST, prompt_tokens NULLS LAST,
         completion_tokens NULLS LAST, turns NULLS LAST, source NULLS LAST, cache_hit NULLS LAST,
         duration_s NULLS LAST, session_id NULLS LAST
