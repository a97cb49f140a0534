WITH briefed AS (
    SELECT day || '|' || chain AS entry, summary_hash AS briefing_hash FROM {{attestation_records}}
)
SELECT entry,
       CASE WHEN briefing_hash = summary_hash THEN 'match'
            WHEN briefing_hash <> summary_hash THEN 'mismatch'
            WHEN summary_hash IS NULL THEN 'unpublished'
            ELSE 'orphan' END AS status,
       briefing_hash, summary_hash AS registry_hash, block_number
FROM briefed
FULL JOIN {{latest_publications}} USING (entry)
