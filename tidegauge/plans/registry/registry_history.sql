WITH islands AS (
    SELECT *, nth - row_number() OVER (PARTITION BY entry, summary_hash ORDER BY nth) AS island
    FROM {{registry_publications}}
), runs AS (
    SELECT entry, summary_hash, min(nth) AS opened, arg_min(sender, nth) AS sender,
           min(block_number) AS from_block, count(*) AS publish_count
    FROM islands
    GROUP BY entry, summary_hash, island
)
SELECT entry, (row_number() OVER in_order)::INT AS version, summary_hash, sender, from_block,
       lead(from_block) OVER in_order AS to_block, publish_count
FROM runs
WINDOW in_order AS (PARTITION BY entry ORDER BY opened)
