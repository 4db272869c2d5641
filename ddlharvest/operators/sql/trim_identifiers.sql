SELECT tvm_id, trim(database_name) AS database_name, trim(table_name) AS table_name FROM source_objects
