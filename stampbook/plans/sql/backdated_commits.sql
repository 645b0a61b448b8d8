WITH logs AS (
  SELECT chain_id, lower(transaction_hash) AS tx, block_timestamp, unnest(logs) AS l
  FROM chain_receipts WHERE status = 1
), events AS (
  SELECT chain_id, CASE WHEN tx LIKE '0x%' THEN tx ELSE '0x' || tx END AS transaction_hash, l.log_index AS log_index,
         l.event AS event, lower(l.user) AS user,
         CASE WHEN lower(l.object_cid) LIKE '0x%' THEN lower(l.object_cid) ELSE '0x' || lower(l.object_cid) END
           AS object_cid,
         try_cast(rtrim(l.timestamp, 'n') AS BIGINT) AS claimed_ts,
         try_cast(rtrim(block_timestamp, 'n') AS BIGINT) AS block_ts
  FROM logs WHERE l.event IN ('AddObject', 'AddSetObject')
)
SELECT DISTINCT *, block_ts - claimed_ts AS lag_seconds FROM events WHERE claimed_ts < block_ts
