SELECT process, pass_number, count(*) AS rows,
       count(*) FILTER (WHERE result = 'Success') AS successes, count(*) FILTER (WHERE result = 'Failure') AS failures,
       count(DISTINCT (db, object, object_type)) AS objects, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM migration_history GROUP BY process, pass_number
