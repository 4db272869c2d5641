WITH inv AS (  SELECT DISTINCT trim(o.database_name) AS db, trim(o.table_name) AS object, km.object_type
  FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind
  WHERE trim(o.database_name) IN (SELECT trim(database_name) FROM source_databases WHERE db_kind = 'D')
), s AS (
  SELECT db, object, object_type, max(timestamp) AS last_success_time
  FROM migration_history WHERE process = 'ddl_extraction' AND result = 'Success' GROUP BY 1, 2, 3
), a AS (
  SELECT trim(o.database_name) AS db, trim(o.table_name) AS object, km.object_type, max(o.last_alter_time) AS last_alter_time
  FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind GROUP BY 1, 2, 3
)
SELECT inv.db, inv.object, inv.object_type, a.last_alter_time, s.last_success_time
FROM inv JOIN s USING (db, object, object_type) JOIN a USING (db, object, object_type)
WHERE a.last_alter_time > s.last_success_time
