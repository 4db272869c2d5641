WITH inv AS (  SELECT DISTINCT trim(o.database_name) AS db, trim(o.table_name) AS object, km.object_type
  FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind
  WHERE trim(o.database_name) IN (SELECT trim(database_name) FROM source_databases WHERE db_kind = 'D')
), xv AS (  SELECT line_no, db, name AS object, ty AS object_type, coalesce(name = '*', false) AS is_wildcard
  FROM (  SELECT line_no, object AS raw_object, object_type AS raw_type, t, ty, dot, dots, db, name,
           CASE WHEN t IS NULL OR dot = 0 THEN 'no_dot'
                WHEN dots > 1 THEN 'extra_dot'
                WHEN db = '' OR name = '' THEN 'empty_part'
                WHEN name <> '*' AND (ty IS NULL OR ty NOT IN ('table', 'view', 'macro', 'procedure', 'udf')) THEN 'bad_type' END AS reason
    FROM (
      SELECT *, CASE WHEN dot > 0 THEN trim(substr(t, 1, dot - 1)) ELSE t END AS db,
                CASE WHEN dot > 0 THEN trim(substr(t, dot + 1)) END AS name
      FROM (
        SELECT line_no, object, object_type, trim(object) AS t, trim(object_type) AS ty,
               strpos(trim(object), '.') AS dot,
               length(trim(object)) - length(replace(trim(object), '.', '')) AS dots
        FROM exclude_lines
        WHERE NOT ((object IS NULL OR trim(object) = '') AND (object_type IS NULL OR trim(object_type) = ''))
      ) a
    ) b
  ) p
  WHERE reason IS NULL
)
SELECT i.db, i.object, i.object_type FROM inv i
WHERE NOT EXISTS (SELECT 1 FROM xv WHERE NOT xv.is_wildcard AND xv.db = i.db AND xv.object = i.object AND xv.object_type = i.object_type)
  AND NOT EXISTS (SELECT 1 FROM xv WHERE xv.is_wildcard AND lower(xv.db) = lower(i.db))
