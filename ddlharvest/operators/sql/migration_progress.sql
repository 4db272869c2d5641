WITH inv AS (  SELECT DISTINCT trim(o.database_name) AS db, trim(o.table_name) AS object, km.object_type
  FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind
  WHERE trim(o.database_name) IN (SELECT trim(database_name) FROM source_databases WHERE db_kind = 'D')
), f AS (
  SELECT db, object, object_type,
         bool_or(process = 'ddl_extraction') AS x, bool_or(process = 'ddl_transpile') AS t, bool_or(process = 'ddl_apply') AS a
  FROM migration_history WHERE result = 'Success' GROUP BY 1, 2, 3
)
SELECT inv.db, count(*) AS objects, count(*) FILTER (WHERE f.x) AS extracted,
       count(*) FILTER (WHERE f.t) AS transpiled, count(*) FILTER (WHERE f.a) AS applied
FROM inv LEFT JOIN f USING (db, object, object_type)
GROUP BY inv.db
