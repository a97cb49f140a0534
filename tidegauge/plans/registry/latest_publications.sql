-- The last event of each entry.
FROM {{registry_publications}}
QUALIFY nth = max(nth) OVER (PARTITION BY entry)
