WITH s AS (SELECT object_cid, transaction_hash, chain_id, set_cid FROM (
    SELECT object_cid, transaction_hash, chain_id, set_cid,
           row_number() OVER (PARTITION BY object_cid, transaction_hash, chain_id ORDER BY timestamp, id) AS rn
    FROM event_add_set_object) WHERE rn = 1),
r AS (
    SELECT o.*, lower(o.object_cid) AS cid,
           row_number() OVER (PARTITION BY lower(o.object_cid) ORDER BY o.timestamp, o.id) AS rn
    FROM event_add_object o),
c AS (SELECT lower(object_cid) AS cid, count(*) AS n_receipts, count(DISTINCT lower("user")) AS n_users
      FROM event_add_object GROUP BY lower(object_cid))
SELECT r.cid AS object_cid, lower(r."user") AS "user", r.chain_id, r.transaction_hash, r.timestamp, r.id, s.set_cid,
       c.n_receipts, c.n_users
FROM r JOIN c USING (cid)
LEFT JOIN s ON s.object_cid = r.object_cid AND s.transaction_hash = r.transaction_hash AND s.chain_id = r.chain_id
WHERE r.rn = 1
