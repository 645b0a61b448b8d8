SELECT lower("user") AS "user", set_cid,
       list(object_cid ORDER BY timestamp, id) AS object_cids,
       list(timestamp ORDER BY timestamp, id) AS timestamps,
       CAST(count(*) AS INTEGER) AS length
FROM event_add_set_object GROUP BY lower("user"), set_cid
