SELECT db, object, object_type,
       max(timestamp) FILTER (WHERE process = 'ddl_extraction' AND result = 'Success') AS waiting_since,
       bool_or(process = 'ddl_transpile') AS tried
FROM migration_history WHERE process IN ('ddl_extraction', 'ddl_transpile')
GROUP BY db, object, object_type
HAVING waiting_since IS NOT NULL AND NOT bool_or(process = 'ddl_transpile' AND result = 'Success')
