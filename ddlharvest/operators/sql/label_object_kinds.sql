SELECT trim(o.database_name) AS database_name, trim(o.table_name) AS table_name, o.table_kind, km.object_type
FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind
