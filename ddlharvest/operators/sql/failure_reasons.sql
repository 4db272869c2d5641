WITH f AS (
  SELECT pass_number, object_type, db, object, trim(regexp_replace(error_message, '\s+', ' ', 'g')) AS c
  FROM migration_history WHERE process = 'ddl_extraction' AND result = 'Failure'
)
SELECT pass_number, object_type,
       CASE WHEN starts_with(c, '[') AND strpos(c, ']') > 0 THEN substr(c, 1, strpos(c, ']')) ELSE c END AS reason,
       count(*) AS failures, count(DISTINCT (db, object)) AS objects
FROM f GROUP BY 1, 2, 3
