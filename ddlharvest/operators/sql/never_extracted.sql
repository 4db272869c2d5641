WITH inv AS (  SELECT DISTINCT trim(o.database_name) AS db, trim(o.table_name) AS object, km.object_type
  FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind
  WHERE trim(o.database_name) IN (SELECT trim(database_name) FROM source_databases WHERE db_kind = 'D')
), h AS (
  SELECT db, object, object_type, count(*) AS attempts, bool_or(result = 'Success') AS ok
  FROM migration_history WHERE process = 'ddl_extraction' GROUP BY 1, 2, 3
)
SELECT inv.db, inv.object, inv.object_type, coalesce(h.attempts, 0) AS attempts
FROM inv LEFT JOIN h USING (db, object, object_type)
WHERE NOT coalesce(h.ok, false)
