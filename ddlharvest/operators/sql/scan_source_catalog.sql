SELECT database_name, table_name, table_kind FROM source_objects
