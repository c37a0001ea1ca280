SELECT * FROM usage_requests
WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
