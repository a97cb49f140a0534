WITH calls AS (
    SELECT *, (epoch_us(replied_at) - epoch_us(received_at)) / 1e6 AS wait_seconds
    FROM briefing_requests
    LEFT JOIN {{stripped_replies}} USING (request_id)
)
SELECT date_trunc('week', timezone('Asia/Tokyo', received_at))::DATE AS week, model,
       count(*) AS requests,
       count(error_text) AS errors,
       count(replied_at) FILTER (error_text IS NULL AND usable_text IS NULL) AS empty_replies,
       count(usable_text) / count(*) AS usable_share,
       avg(wait_seconds) AS mean_wait_seconds,
       max(wait_seconds) AS max_wait_seconds
FROM calls
GROUP BY ALL
