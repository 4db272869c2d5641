WITH r AS (
  SELECT lower(trim(database_name)) AS kd, lower(trim(object_name)) AS ko, table_kind AS kk,
         from_pass, row_no, reply_id, error_text, coalesce(length(reply_text), 0) AS len,
         database_name, object_name
  FROM source_replies WHERE from_pass <= 0
), newest AS (
  SELECT kd, ko, kk, max(from_pass) AS from_pass,
         arg_min(database_name, reply_id) AS db, arg_min(object_name, reply_id) AS object
  FROM r GROUP BY kd, ko, kk
), answer AS (
  SELECT r.*, newest.db, newest.object FROM r JOIN newest USING (kd, ko, kk, from_pass)
)
SELECT any_value(db) AS db, any_value(object) AS object,
       CASE kk WHEN 'T' THEN 'table' WHEN 'V' THEN 'view' WHEN 'M' THEN 'macro'
               WHEN 'P' THEN 'procedure' WHEN 'F' THEN 'udf' END AS object_type,
       count(row_no) AS rows, arg_min(len, (row_no IS NULL, row_no, reply_id)) AS first_chars, sum(len) AS total_chars
FROM answer
GROUP BY kd, ko, kk
HAVING count(row_no) >= 2 AND NOT bool_or(error_text IS NOT NULL)
