WITH good AS (
    SELECT * FROM chain_receipts
    WHERE status = 1 AND TRY_CAST(NULLIF(regexp_extract(block_timestamp, '^\s*(-?\d+)n?\s*$', 1), '') AS BIGINT) IS NOT NULL
      AND len(list_filter(logs, lambda l: l.event IN ('AddObject', 'AddSetObject')
              AND TRY_CAST(NULLIF(regexp_extract(l.timestamp, '^\s*(-?\d+)n?\s*$', 1), '') AS BIGINT) IS NULL)) = 0),
logs AS (SELECT chain_id, block_number, block_timestamp, CASE WHEN lower(trim(transaction_hash)) LIKE '0x%' THEN lower(trim(transaction_hash)) ELSE '0x' || lower(trim(transaction_hash)) END AS transaction_hash,
                unnest(logs) AS l FROM good),
ev AS (
    SELECT transaction_hash || '-' || CAST(l.log_index AS VARCHAR) AS id, l.event AS event, lower(l."user") AS "user",
           CASE WHEN l.event <> 'AddObject' THEN CASE WHEN lower(trim(l.set_cid)) LIKE '0x%' THEN lower(trim(l.set_cid)) ELSE '0x' || lower(trim(l.set_cid)) END END AS set_cid,
           CASE WHEN l.event <> 'AddSet' THEN CASE WHEN lower(trim(l.object_cid)) LIKE '0x%' THEN lower(trim(l.object_cid)) ELSE '0x' || lower(trim(l.object_cid)) END END AS object_cid,
           chain_id, transaction_hash, l.log_index AS log_index, block_number,
           CASE WHEN l.event = 'AddSet' THEN TRY_CAST(NULLIF(regexp_extract(block_timestamp, '^\s*(-?\d+)n?\s*$', 1), '') AS BIGINT) ELSE TRY_CAST(NULLIF(regexp_extract(l.timestamp, '^\s*(-?\d+)n?\s*$', 1), '') AS BIGINT) END * 1000
               AS timestamp
    FROM logs WHERE l.event IN ('AddObject', 'AddSetObject', 'AddSet')),
events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY chain_id, transaction_hash, log_index
                                     ORDER BY id, event, "user", set_cid, object_cid, block_number, timestamp) AS rn
        FROM ev) WHERE rn = 1)
SELECT id, event, "user", set_cid, object_cid, chain_id, transaction_hash, log_index, block_number, timestamp
FROM events
