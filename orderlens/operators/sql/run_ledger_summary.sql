-- Runs, loaded rows and unfinished runs per recorded status.
SELECT status, COUNT(*) AS runs, MIN(start_time) AS first_start, MAX(start_time) AS last_start,
       CAST(COALESCE(SUM(rows_processed), 0) AS BIGINT) AS rows_processed,
       COUNT(*) FILTER (WHERE end_time IS NULL) AS unfinished,
       CAST(MAX(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)) AS BIGINT) AS max_duration_seconds
FROM run_ledger GROUP BY status
