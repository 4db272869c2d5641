SELECT CAST(coalesce(max(pass_number), -1) + 1 AS INTEGER) AS next_pass FROM migration_history WHERE process = 'ddl_extraction'
