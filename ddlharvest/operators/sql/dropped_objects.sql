WITH cat AS (  SELECT trim(o.database_name) AS db, trim(o.table_name) AS object, km.object_type
  FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind
)
SELECT db, object, object_type, count(*) AS rows, max(timestamp) AS last_time
FROM migration_history h WHERE process = 'ddl_extraction'
  AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.db = h.db AND cat.object = h.object AND cat.object_type = h.object_type)
GROUP BY db, object, object_type
