WITH u AS (SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'main' AS source, 1 AS priority
    FROM event_add_set_object
    UNION ALL
    SELECT id, "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, 'mirror' AS source, 2 AS priority
    FROM mirror_add_set_object)
SELECT transaction_hash, id, lower("user") AS "user", set_cid, object_cid, chain_id, timestamp, source FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(transaction_hash) ORDER BY priority, id) AS rn FROM u)
WHERE rn = 1
