SELECT CAST(row_number() OVER (ORDER BY database_name) AS INTEGER) AS position, database_name
FROM (SELECT DISTINCT trim(database_name) AS database_name FROM source_databases WHERE db_kind = 'D') d
