WITH u AS (SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'main' AS source, 1 AS priority
    FROM event_add_set_object
    UNION ALL
    SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'mirror' AS source, 2 AS priority
    FROM mirror_add_set_object),
q AS (SELECT DISTINCT lower(object_cid) AS cid FROM match_criteria),
h AS (SELECT u.*, q.cid FROM u JOIN q ON lower(u.object_cid) = q.cid),
b AS (SELECT cid, min(priority) AS p FROM h GROUP BY cid)
SELECT h.cid AS object_cid, h.source, h.id, lower(h."user") AS "user", h.set_cid, h.chain_id, h.transaction_hash,
       h.timestamp
FROM h JOIN b ON h.cid = b.cid AND h.priority = b.p
