SELECT DISTINCT db || '.' || object AS object, object_type
FROM migration_history WHERE process = 'ddl_extraction'
GROUP BY db, object, object_type
HAVING NOT bool_or(result = 'Success') AND strpos(object, '.') = 0
