-- One proof per transaction, from its newest valid file.
SELECT p.* EXCLUDE (file_name, valid)
FROM {{proof_archive_read}} p
JOIN proof_files USING (file_name)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY modified_at DESC, file_name DESC) = 1
