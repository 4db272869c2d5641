SELECT db, object, object_type, count(*) AS attempts, count(DISTINCT pass_number) AS passes,
       arg_min(error_message, (epoch_us(timestamp) * -1, error_message IS NULL, error_message)) AS last_error
FROM migration_history WHERE process = 'ddl_extraction'
GROUP BY db, object, object_type
HAVING NOT bool_or(result = 'Success')
