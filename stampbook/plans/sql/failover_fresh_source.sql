WITH u AS (SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'main' AS source, 1 AS priority
    FROM event_add_set_object
    UNION ALL
    SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'mirror' AS source, 2 AS priority
    FROM mirror_add_set_object),
f AS (
    SELECT min(p) AS p FROM (
        SELECT 1 AS p FROM last_batch_processing_time
        WHERE id = 'index-main' AND 1750118430000 - timestamp <= 60000
        UNION ALL
        SELECT 2 AS p FROM last_batch_processing_time
        WHERE id = 'index-mirror' AND 1750118430000 - timestamp <= 60000))
SELECT "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, id, source FROM (
    SELECT lower(u."user") AS "user", u.set_cid, u.object_cid, u.chain_id, u.transaction_hash, u.timestamp, u.id,
           u.source,
           row_number() OVER (PARTITION BY lower(u."user"), u.set_cid ORDER BY u.timestamp DESC, u.id DESC) AS rn
    FROM u JOIN f ON u.priority = f.p) WHERE rn = 1
