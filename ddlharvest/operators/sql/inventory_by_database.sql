WITH o AS (SELECT DISTINCT trim(database_name) AS db, trim(table_name) AS object, table_kind FROM source_objects),
c AS (
  SELECT db, count(*) FILTER (WHERE table_kind = 'T') AS tables, count(*) FILTER (WHERE table_kind = 'V') AS views,
         count(*) FILTER (WHERE table_kind = 'M') AS macros, count(*) FILTER (WHERE table_kind = 'P') AS procedures,
         count(*) FILTER (WHERE table_kind = 'F') AS udfs,
         count(*) FILTER (WHERE table_kind IS NULL OR table_kind NOT IN ('T', 'V', 'M', 'P', 'F')) AS other
  FROM o GROUP BY db
)
SELECT trim(d.database_name) AS db, d.db_kind, coalesce(tables, 0) AS tables, coalesce(views, 0) AS views,
       coalesce(macros, 0) AS macros, coalesce(procedures, 0) AS procedures, coalesce(udfs, 0) AS udfs,
       coalesce(other, 0) AS other
FROM source_databases d LEFT JOIN c ON c.db = trim(d.database_name)
