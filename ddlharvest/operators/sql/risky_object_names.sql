WITH n AS (
  SELECT trim(database_name) AS db, trim(table_name) AS object, table_kind, bool_or(table_name <> trim(table_name)) AS padded
  FROM source_objects WHERE table_kind IN ('T', 'V', 'M', 'P', 'F')
  GROUP BY 1, 2, 3
), f AS (
  SELECT db, object, table_kind, padded,
         regexp_matches(object, '[^\x00-\x7F]') AS non_ascii,
         (strpos(object, '''') > 0 OR strpos(object, '"') > 0) AS quote,
         strpos(object, '.') > 0 AS dot,
         regexp_matches(object, '\p{Ll}') AS lower,
         length(object) > 30 AS long
  FROM n
)
SELECT * FROM f WHERE padded OR non_ascii OR quote OR dot OR lower OR long
