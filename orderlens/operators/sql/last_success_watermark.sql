-- Start of the latest successful run, or the default bookmark.
WITH wm AS (
    SELECT COALESCE(MAX(start_time), TIMESTAMP '2000-01-01 00:00:00') AS w
    FROM run_ledger WHERE status = 'success'
)
SELECT w AS watermark FROM wm
