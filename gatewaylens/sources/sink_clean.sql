SELECT * FROM usage_requests
