WITH delays AS (
    SELECT r.chain,
           (epoch_us(min(p.block_timestamp)) - epoch_us(timezone('Asia/Tokyo', (r.day::DATE + 1)::TIMESTAMP))) / 3.6e9
               AS delay_hours
    FROM {{attestation_records}} r
    LEFT JOIN {{registry_publications}} p ON p.entry = r.day || '|' || r.chain AND p.summary_hash = r.summary_hash
    GROUP BY r.day, r.chain
)
SELECT chain, count(*) AS briefings, count(delay_hours) AS published,
       count(*) FILTER (delay_hours <= 24) AS within_a_day,
       avg(delay_hours) AS mean_delay_hours, max(delay_hours) AS max_delay_hours
FROM delays
GROUP BY chain
