WITH wanted AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day, chain
    FROM flows_daily
    GROUP BY chain
)
FROM {{contrast_of_wanted_days}}
