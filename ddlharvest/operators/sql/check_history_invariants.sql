WITH h AS (SELECT * FROM migration_history),
flagged AS (
  SELECT 'unknown_process' AS rule, process, pass_number, db, object, object_type FROM h
  WHERE process IS NULL OR process NOT IN ('ddl_extraction', 'ddl_transpile', 'ddl_apply')
  UNION ALL
  SELECT 'bad_type', process, pass_number, db, object, object_type FROM h
  WHERE object_type IS NULL OR object_type NOT IN ('table', 'view', 'macro', 'procedure', 'udf')
  UNION ALL
  SELECT 'result_mismatch', process, pass_number, db, object, object_type FROM h
  WHERE process = 'ddl_extraction' AND result IS DISTINCT FROM (CASE WHEN error_message IS NULL THEN 'Success' ELSE 'Failure' END)
  UNION ALL
  SELECT 'orphan_retry', process, pass_number, db, object, object_type FROM h
  WHERE process = 'ddl_extraction' AND pass_number >= 1 AND NOT EXISTS (
    SELECT 1 FROM h f WHERE f.process = 'ddl_extraction' AND f.result = 'Failure' AND f.pass_number = h.pass_number - 1
      AND f.db = h.db AND f.object = h.object AND f.object_type = h.object_type)
  UNION ALL
  SELECT 'repeated_row', process, pass_number, db, object, object_type FROM (
    SELECT *, count(*) OVER (PARTITION BY db, object, ddl_output, error_message, object_type, pass_number, process, catalog, timestamp, result) AS copies FROM h
  ) r WHERE copies >= 2
)
SELECT rule, process, pass_number, db, object, object_type, count(*) AS rows
FROM flagged GROUP BY ALL
