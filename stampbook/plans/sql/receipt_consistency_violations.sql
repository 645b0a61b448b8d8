WITH logs AS (
    SELECT chain_id, CASE WHEN lower(trim(transaction_hash)) LIKE '0x%' THEN lower(trim(transaction_hash)) ELSE '0x' || lower(trim(transaction_hash)) END AS transaction_hash, lower(sender) AS sender,
           unnest(logs) AS l
    FROM chain_receipts WHERE status = 1)
SELECT DISTINCT chain_id, transaction_hash, l.log_index AS log_index, sender, lower(l."user") AS event_user,
       CASE WHEN lower(trim(l.set_cid)) LIKE '0x%' THEN lower(trim(l.set_cid)) ELSE '0x' || lower(trim(l.set_cid)) END AS set_cid
FROM logs WHERE l.event = 'AddSet' AND lower(l."user") <> sender
