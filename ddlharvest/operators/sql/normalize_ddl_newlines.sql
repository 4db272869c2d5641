SELECT reply_id, replace(reply_text, chr(13), chr(10)) AS ddl FROM source_replies WHERE reply_text IS NOT NULL
