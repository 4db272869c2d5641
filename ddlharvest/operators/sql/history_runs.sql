WITH w AS (
  SELECT process, pass_number, timestamp, count(*) AS rows, count(*) FILTER (WHERE result = 'Failure') AS failures
  FROM migration_history GROUP BY 1, 2, 3
)
SELECT w.*, (w.pass_number <> -1 AND EXISTS (
  SELECT 1 FROM migration_history h
  WHERE h.process = w.process AND h.pass_number > w.pass_number AND h.pass_number <> -1 AND h.timestamp < w.timestamp
)) AS late
FROM w
