-- The daily flows, with the merged book in place of the stored one.
WITH merged AS {{address_book_merge}}
FROM (WITH address_book AS (FROM merged) FROM {{daily_bridge_flows}})
