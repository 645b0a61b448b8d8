WITH c AS (SELECT DISTINCT criteria_id, object_cid FROM match_criteria),
k AS (SELECT criteria_id, count(*) AS k FROM c GROUP BY criteria_id),
ix AS (SELECT DISTINCT object_cid, "user", set_cid FROM event_add_set_object),
h AS (SELECT c.criteria_id, ix."user", ix.set_cid, count(*) AS hits FROM c JOIN ix USING (object_cid)
      GROUP BY c.criteria_id, ix."user", ix.set_cid),
cand AS (
    SELECT * FROM (
        SELECT h.criteria_id, h."user", h.set_cid,
               CAST(row_number() OVER (PARTITION BY h.criteria_id ORDER BY h."user", h.set_cid) AS INTEGER) AS cand_pos
        FROM h JOIN k USING (criteria_id) WHERE h.hits = k.k) WHERE cand_pos <= 5),
cl AS (SELECT DISTINCT criteria_id, pos, object_cid, timestamp FROM match_criteria),
ci AS (SELECT *, row_number() OVER (PARTITION BY criteria_id ORDER BY timestamp, pos) - 1 AS i,
              count(*) OVER (PARTITION BY criteria_id) AS n FROM cl),
cs AS (SELECT DISTINCT "user", set_cid FROM cand),
seqs AS (
    SELECT e."user", e.set_cid, e.object_cid, e.timestamp,
           row_number() OVER (PARTITION BY e."user", e.set_cid ORDER BY e.timestamp, e.id) - 1 AS i,
           count(*) OVER (PARTITION BY e."user", e.set_cid) AS len
    FROM event_add_set_object e JOIN cs ON e."user" = cs."user" AND e.set_cid = cs.set_cid),
lens AS (SELECT DISTINCT "user", set_cid, len FROM seqs),
pairs AS (
    SELECT cand.criteria_id, cand."user", cand.set_cid, ci.i, ci.n, ci.object_cid AS c_cid, ci.timestamp AS c_ts,
           s.object_cid AS s_cid, s.timestamp AS s_ts
    FROM cand JOIN ci USING (criteria_id)
    LEFT JOIN seqs s ON s."user" = cand."user" AND s.set_cid = cand.set_cid AND s.i = ci.i),
agg AS (
    SELECT criteria_id, "user", set_cid, n, sum(CASE WHEN c_cid = s_cid THEN 1 ELSE 0 END) AS eq,
           sum(abs(c_ts - s_ts)) AS d, max(CASE WHEN i = n - 1 THEN s_ts END) AS last_ts
    FROM pairs GROUP BY criteria_id, "user", set_cid, n),
m AS (
    SELECT agg.*, lens.len,
           row_number() OVER (PARTITION BY agg.criteria_id ORDER BY agg.d, agg."user", agg.set_cid) AS r
    FROM agg JOIN lens ON agg."user" = lens."user" AND agg.set_cid = lens.set_cid WHERE agg.eq = agg.n),
t AS (SELECT *, max(d) OVER (PARTITION BY criteria_id) AS dmax FROM m WHERE r <= 5)
SELECT criteria_id, CASE WHEN dmax = 0 THEN 1.0 ELSE 1.0 - CAST(d AS DOUBLE) / CAST(dmax AS DOUBLE) END AS rank,
       set_cid, "user", last_ts AS last_matching_element_timestamp, len = n AS is_full_match,
       (SELECT max(timestamp) FROM last_batch_processing_time) AS data_freshness_timestamp
FROM t
