SELECT process, pass_number, count(*) AS rows, count(*) FILTER (WHERE result = 'Failure') AS failures
FROM migration_history GROUP BY process, pass_number
