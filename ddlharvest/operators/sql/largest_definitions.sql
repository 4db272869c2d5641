SELECT CAST(row_number() OVER (ORDER BY chars DESC, db, object, object_type) AS INTEGER) AS position,
       db, object, object_type, chars,
       CASE WHEN chars = 0 THEN 0 ELSE length(ddl_output) - length(replace(ddl_output, chr(10), '')) + 1 END AS lines
FROM (  SELECT * FROM (
    SELECT db, object, object_type, timestamp, pass_number, ddl_output,
           coalesce(length(ddl_output), 0) AS chars,
           row_number() OVER (PARTITION BY db, object, object_type
                              ORDER BY timestamp DESC, pass_number DESC, length(ddl_output) DESC NULLS LAST, ddl_output NULLS FIRST) AS rn
    FROM migration_history WHERE process = 'ddl_extraction' AND result = 'Success'
  ) s WHERE rn = 1
) l
ORDER BY position LIMIT 20
