SELECT list, line_no, raw_object AS object, raw_type AS object_type, reason FROM (
  SELECT 'include' AS list, line_no, object AS raw_object, object_type AS raw_type, t, ty, dot, dots, db, name,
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
      FROM include_lines
      WHERE NOT ((object IS NULL OR trim(object) = '') AND (object_type IS NULL OR trim(object_type) = ''))
    ) a
  ) b
  UNION ALL
  SELECT 'exclude' AS list, line_no, object AS raw_object, object_type AS raw_type, t, ty, dot, dots, db, name,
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
) p WHERE reason IS NOT NULL
