SELECT db, object, ddl_output, error_message, object_type, pass_number, process, catalog, timestamp, result FROM migration_history
