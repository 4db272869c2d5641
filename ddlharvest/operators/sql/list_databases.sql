SELECT DISTINCT trim(database_name) AS database_name FROM source_databases WHERE db_kind = 'D'
