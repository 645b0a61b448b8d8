WITH u AS (SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'main' AS source, 1 AS priority
    FROM event_add_set_object
    UNION ALL
    SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'mirror' AS source, 2 AS priority
    FROM mirror_add_set_object)
SELECT "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, id, source FROM (
    SELECT lower("user") AS "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, id, source,
           row_number() OVER (PARTITION BY lower("user"), set_cid ORDER BY timestamp DESC, priority, id DESC) AS rn
    FROM u) WHERE rn = 1
