, ordered AS (SELECT *, lag(created_at) OVER (ORDER BY created_at, id) AS prev FROM quarantine_log WHERE created_at IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
  OVER (ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS run_no FROM ordered),
runs AS (SELECT run_no, min(created_at) AS run_start FROM numbered GROUP BY run_no),
per AS (SELECT r.run_start, n.table_name, n.reason, count(*) AS rows FROM numbered n JOIN runs r ON n.run_no = r.run_no GROUP BY ALL)
SELECT run_start, table_name, reason, rows,
  lag(run_start) OVER (PARTITION BY table_name, reason ORDER BY run_start) AS previous_run,
  rows - lag(rows) OVER (PARTITION BY table_name, reason ORDER BY run_start) AS change
FROM per
