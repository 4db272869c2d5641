SELECT db, object, object_type, pass_number, process, error_message,
       CASE WHEN error_message IS NULL THEN 'Success' ELSE 'Failure' END AS derived
FROM migration_history
