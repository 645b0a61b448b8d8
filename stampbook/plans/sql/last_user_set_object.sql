SELECT "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, id, n_objects FROM (
    SELECT lower("user") AS "user", set_cid, object_cid, chain_id, transaction_hash, timestamp, id,
           count(*) OVER (PARTITION BY lower("user"), set_cid) AS n_objects,
           row_number() OVER (PARTITION BY lower("user"), set_cid ORDER BY timestamp DESC, id DESC) AS rn
    FROM event_add_set_object) WHERE rn = 1
