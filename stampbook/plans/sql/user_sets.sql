WITH u AS (SELECT DISTINCT lower(trim(owner)) AS u FROM set_names)
SELECT lower(s."user") AS "user", s.set_cid, s.chain_id, s.transaction_hash, s.timestamp, s.id,
       CAST(row_number() OVER (PARTITION BY lower(s."user") ORDER BY s.timestamp, s.id) AS INTEGER) AS seq
FROM event_add_set s JOIN u ON lower(s."user") = u.u
