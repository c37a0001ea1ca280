SELECT 'session_id_null' AS "check", CAST(COUNT(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS violations FROM usage_requests
UNION ALL SELECT 'request_id_null', COUNT(*) FILTER (WHERE request_id IS NULL) FROM usage_requests
UNION ALL SELECT 'user_missing', COUNT(*) FILTER (WHERE "user" IS NULL OR "user" = '') FROM usage_requests
UNION ALL SELECT 'model_null', COUNT(*) FILTER (WHERE model IS NULL) FROM usage_requests
UNION ALL SELECT 'cost_invalid', COUNT(*) FILTER (WHERE cost_usd IS NULL OR isnan(cost_usd) OR cost_usd < 0) FROM usage_requests
UNION ALL SELECT 'tokens_invalid', COUNT(*) FILTER (WHERE prompt_tokens IS NULL OR prompt_tokens < 0
    OR completion_tokens IS NULL OR completion_tokens < 0 OR total_tokens IS NULL OR total_tokens < 0) FROM usage_requests
UNION ALL SELECT 'turns_invalid', COUNT(*) FILTER (WHERE turns IS NULL OR turns < 0) FROM usage_requests
UNION ALL SELECT 'source_label', COUNT(*) FILTER (WHERE source IS NULL
    OR source NOT IN ('Claude-Code', 'curl', 'python-script', 'SafeMind', 'unknown')) FROM usage_requests
UNION ALL SELECT 'cache_hit_null', COUNT(*) FILTER (WHERE cache_hit IS NULL) FROM usage_requests
UNION ALL SELECT 'ingest_date_null', COUNT(*) FILTER (WHERE ingest_date IS NULL) FROM usage_requests
