-- One size per database and date: the last loaded, the greatest on ties.
SELECT account, database_id, usage_date, average_database_bytes AS bytes
FROM storage_usage
WHERE average_database_bytes IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account, database_id, usage_date ORDER BY loaded_at DESC, average_database_bytes DESC
) = 1
