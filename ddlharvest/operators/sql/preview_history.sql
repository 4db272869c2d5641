SELECT CAST(row_number() OVER (ORDER BY pass_number, db, object, object_type, process, timestamp, result,
                              error_message NULLS FIRST, ddl_output NULLS FIRST, catalog NULLS FIRST) AS INTEGER) AS position,
       db, object, ddl_output, error_message, object_type, pass_number, process, catalog, timestamp, result
FROM migration_history
ORDER BY position LIMIT 10
