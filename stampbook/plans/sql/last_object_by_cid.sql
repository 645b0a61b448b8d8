WITH s AS (SELECT object_cid, transaction_hash, chain_id, set_cid FROM (
    SELECT object_cid, transaction_hash, chain_id, set_cid,
           row_number() OVER (PARTITION BY object_cid, transaction_hash, chain_id ORDER BY timestamp, id) AS rn
    FROM event_add_set_object) WHERE rn = 1),
q AS (SELECT DISTINCT lower(object_cid) AS cid FROM match_criteria),
r AS (
    SELECT o.*, q.cid,
           row_number() OVER (PARTITION BY q.cid ORDER BY o.timestamp DESC, o.id DESC) AS rn,
           count(*) OVER (PARTITION BY q.cid) AS n_receipts
    FROM event_add_object o JOIN q ON lower(o.object_cid) = q.cid)
SELECT r.cid AS object_cid, lower(r."user") AS "user", r.chain_id, r.transaction_hash, r.timestamp, r.id, s.set_cid,
       r.n_receipts
FROM r LEFT JOIN s ON s.object_cid = r.object_cid AND s.transaction_hash = r.transaction_hash AND s.chain_id = r.chain_id
WHERE r.rn = 1
