SELECT process, pass_number, db, object, object_type, count(*) AS rows, count(DISTINCT timestamp) AS writes,
       count(DISTINCT (db, object, ddl_output, error_message, object_type, pass_number, process, catalog, timestamp, result)) = 1 AS exact
FROM migration_history GROUP BY process, pass_number, db, object, object_type
HAVING count(*) >= 2
