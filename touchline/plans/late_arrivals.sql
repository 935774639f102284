-- Fetches whose run date is older than the latest run date of any earlier fetch.
WITH d AS (SELECT DISTINCT fetch_seq, kind, run_date FROM landed),
m AS (
  SELECT *, max(run_date) OVER (ORDER BY fetch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM d
)
SELECT fetch_seq, kind, run_date, CAST(date_diff('day', run_date, before) AS INTEGER) AS lag_days
FROM m WHERE before > run_date
