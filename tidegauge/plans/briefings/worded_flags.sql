-- The stored briefings, with the anomaly flag that their wording gives.
SELECT *,
       CASE WHEN regexp_matches(lower(summary_text), 'no anomaly|no significant|未发现显著异常') THEN false
            ELSE coalesce(regexp_matches(lower(summary_text), 'anomal|abnormal|irregular|异常|显著'), false)
       END AS has_anomaly
FROM daily_briefings
