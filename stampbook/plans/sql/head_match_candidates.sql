WITH c AS (SELECT DISTINCT criteria_id, object_cid FROM match_criteria),
k AS (SELECT criteria_id, count(*) AS k FROM c GROUP BY criteria_id),
ix AS (SELECT DISTINCT object_cid, "user", set_cid FROM event_add_set_object),
h AS (SELECT c.criteria_id, ix."user", ix.set_cid, count(*) AS hits FROM c JOIN ix USING (object_cid)
      GROUP BY c.criteria_id, ix."user", ix.set_cid),
cand AS (
    SELECT * FROM (
        SELECT h.criteria_id, h."user", h.set_cid,
               CAST(row_number() OVER (PARTITION BY h.criteria_id ORDER BY h."user", h.set_cid) AS INTEGER) AS cand_pos
        FROM h JOIN k USING (criteria_id) WHERE h.hits = k.k) WHERE cand_pos <= 5)
SELECT criteria_id, "user", set_cid, cand_pos FROM cand
