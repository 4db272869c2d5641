SELECT line_no, object, object_type FROM exclude_lines
WHERE NOT ((object IS NULL OR trim(object) = '') AND (object_type IS NULL OR trim(object_type) = ''))
