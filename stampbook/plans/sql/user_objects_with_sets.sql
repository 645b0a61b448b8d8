WITH s AS (SELECT object_cid, transaction_hash, chain_id, set_cid FROM (
    SELECT object_cid, transaction_hash, chain_id, set_cid,
           row_number() OVER (PARTITION BY object_cid, transaction_hash, chain_id ORDER BY timestamp, id) AS rn
    FROM event_add_set_object) WHERE rn = 1)
SELECT lower(o."user") AS "user", o.object_cid, o.chain_id, o.transaction_hash, o.timestamp, o.id, s.set_cid,
       row_number() OVER (PARTITION BY lower(o."user") ORDER BY o.timestamp, o.id) AS seq
FROM event_add_object o
LEFT JOIN s ON s.object_cid = o.object_cid AND s.transaction_hash = o.transaction_hash AND s.chain_id = o.chain_id
