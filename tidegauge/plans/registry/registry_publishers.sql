WITH marked AS (
    SELECT *, nth = max(nth) OVER (PARTITION BY entry) AS is_current FROM {{registry_publications}}
)
SELECT sender, min(block_number) AS first_block, max(block_number) AS last_block, count(*) AS events,
       count(DISTINCT entry) AS entries, count(*) FILTER (is_current) AS entries_held
FROM marked
GROUP BY sender
