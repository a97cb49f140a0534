-- Each reply once, with its text stripped of Unicode white space if it is usable.
SELECT DISTINCT request_id, model, error_text, replied_at,
       CASE WHEN error_text IS NULL
            THEN nullif(regexp_replace(reply_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
       END AS usable_text
FROM model_replies
