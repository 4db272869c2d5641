WITH inv AS (  SELECT DISTINCT trim(o.database_name) AS db, trim(o.table_name) AS object, km.object_type
  FROM source_objects o JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON o.table_kind = km.table_kind
  WHERE trim(o.database_name) IN (SELECT trim(database_name) FROM source_databases WHERE db_kind = 'D')
)
SELECT c.*,
       CASE WHEN b.kd IS NULL OR b.error_text IS NOT NULL OR b.row_no IS NULL OR b.reply_text IS NULL THEN ''
            ELSE replace(b.reply_text, chr(13), chr(10)) END AS ddl_output,
       CASE WHEN b.kd IS NULL THEN 'object not found: the source returned no definition'
            WHEN b.error_text IS NOT NULL THEN b.error_text
            WHEN b.row_no IS NULL THEN NULL
            WHEN b.reply_text IS NULL THEN 'definition cell is NULL' END AS error_message
FROM inv c
LEFT JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON km.object_type = c.object_type
LEFT JOIN (  SELECT * FROM (
    SELECT lower(trim(database_name)) AS kd, lower(trim(object_name)) AS ko, table_kind AS kk,
           row_no, reply_text, error_text, reply_id, database_name, object_name,
           row_number() OVER (PARTITION BY lower(trim(database_name)), lower(trim(object_name)), table_kind
                              ORDER BY from_pass DESC, error_text IS NULL, row_no IS NOT NULL, row_no, reply_id) AS rn
    FROM source_replies WHERE from_pass <= 0
  ) r WHERE rn = 1
) b ON b.kd = lower(c.db) AND b.ko = lower(c.object) AND b.kk = km.table_kind
