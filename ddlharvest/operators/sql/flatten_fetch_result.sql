WITH keys AS (
  SELECT lower(trim(database_name)) AS kd, lower(trim(object_name)) AS ko, table_kind AS kk,
         arg_min(database_name, reply_id) AS db, arg_min(object_name, reply_id) AS object
  FROM source_replies WHERE from_pass <= 0 GROUP BY 1, 2, 3
), b AS (  SELECT * FROM (
    SELECT lower(trim(database_name)) AS kd, lower(trim(object_name)) AS ko, table_kind AS kk,
           row_no, reply_text, error_text, reply_id, database_name, object_name,
           row_number() OVER (PARTITION BY lower(trim(database_name)), lower(trim(object_name)), table_kind
                              ORDER BY from_pass DESC, error_text IS NULL, row_no IS NOT NULL, row_no, reply_id) AS rn
    FROM source_replies WHERE from_pass <= 0
  ) r WHERE rn = 1
)
SELECT keys.db, keys.object, km.object_type,
       CASE WHEN b.error_text IS NOT NULL OR b.row_no IS NULL OR b.reply_text IS NULL THEN ''
            ELSE replace(b.reply_text, chr(13), chr(10)) END AS ddl_output,
       CASE WHEN b.error_text IS NOT NULL THEN b.error_text
            WHEN b.row_no IS NULL THEN NULL
            WHEN b.reply_text IS NULL THEN 'definition cell is NULL' END AS error_message
FROM keys JOIN b ON b.kd = keys.kd AND b.ko = keys.ko AND b.kk = keys.kk
LEFT JOIN (VALUES ('T', 'table'), ('V', 'view'), ('M', 'macro'), ('P', 'procedure'), ('F', 'udf')) AS km(table_kind, object_type) ON km.table_kind = keys.kk
