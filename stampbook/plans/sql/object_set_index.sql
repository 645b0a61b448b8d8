WITH p AS (
    SELECT lower(object_cid) AS object_cid, lower("user") AS "user", set_cid, timestamp,
           row_number() OVER (PARTITION BY lower("user"), set_cid ORDER BY timestamp, id) - 1 AS pos
    FROM event_add_set_object)
SELECT object_cid, "user", set_cid, count(*) AS n, min(timestamp) AS first_ts, CAST(min(pos) AS INTEGER) AS first_pos
FROM p GROUP BY object_cid, "user", set_cid
