-- Loaded weeks, newest first.
SELECT DISTINCT collection_week AS week FROM weekly_logs ORDER BY week DESC
