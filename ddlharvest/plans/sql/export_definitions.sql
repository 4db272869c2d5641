SELECT db, object, object_type, db || '/' || object_type || '/' || object || '.sql' AS path, chars
FROM (  SELECT * FROM (
    SELECT db, object, object_type, timestamp, pass_number, ddl_output,
           coalesce(length(ddl_output), 0) AS chars,
           row_number() OVER (PARTITION BY db, object, object_type
                              ORDER BY timestamp DESC, pass_number DESC, length(ddl_output) DESC NULLS LAST, ddl_output NULLS FIRST) AS rn
    FROM migration_history WHERE process = 'ddl_extraction' AND result = 'Success'
  ) s WHERE rn = 1
) l WHERE ddl_output IS NOT NULL AND ddl_output <> ''
