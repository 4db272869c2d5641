SELECT db, object, object_type, pass_number, timestamp FROM migration_history
WHERE process = 'ddl_extraction' AND result = 'Success' AND (ddl_output IS NULL OR ddl_output = '')
