SELECT r.day, r.chain, p.tx_hash,
       concat_ws(', ',
                 if(r.has_anomaly <> p.has_anomaly, 'has_anomaly', NULL),
                 if(r.evidence_rows IS DISTINCT FROM p.evidence_rows, 'evidence_rows', NULL),
                 if(r.model <> p.model, 'model', NULL),
                 if(r.uri <> p.uri, 'uri', NULL)) AS differing_fields
FROM {{attestation_records}} r
JOIN {{latest_publications}} p ON p.entry = r.day || '|' || r.chain AND p.summary_hash = r.summary_hash
