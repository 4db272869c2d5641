SELECT db, object, object_type, count(*) AS attempts,
       CASE WHEN max(timestamp) FILTER (WHERE result = 'Success') = max(timestamp) THEN 'Success' ELSE 'Failure' END AS status,
       CAST(arg_max(pass_number, (timestamp, pass_number)) AS INTEGER) AS last_pass,
       max(timestamp) AS last_time,
       max(timestamp) FILTER (WHERE result = 'Success') AS last_success_time
FROM migration_history WHERE process = 'ddl_extraction'
GROUP BY db, object, object_type
