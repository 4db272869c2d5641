WITH n AS (SELECT coalesce(max(pass_number), -1) + 1 AS next_pass FROM migration_history WHERE process = 'ddl_extraction')
SELECT db, object, object_type FROM migration_history, n
WHERE n.next_pass > 0 AND process = 'ddl_extraction' AND result = 'Failure' AND pass_number = n.next_pass - 1
