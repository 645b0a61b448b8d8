WITH n AS (
    SELECT criteria_id, count(*) AS n FROM (SELECT DISTINCT criteria_id, pos FROM match_criteria) GROUP BY criteria_id),
req AS (
    SELECT criteria_id,
           greatest(1, ceil(CAST(n AS DOUBLE) * (CAST(1.0 AS DOUBLE)
               - CASE WHEN n < 5 THEN CAST(0.0 AS DOUBLE) ELSE CAST(0.2 AS DOUBLE) END))) AS req
    FROM n),
cc AS (SELECT DISTINCT criteria_id, object_cid FROM match_criteria),
cnt AS (
    SELECT cc.criteria_id, e."user", e.set_cid, count(*) AS count
    FROM cc JOIN event_add_set_object e USING (object_cid) GROUP BY cc.criteria_id, e."user", e.set_cid)
SELECT criteria_id, "user", set_cid, count, cand_pos FROM (
    SELECT cnt.*, CAST(row_number() OVER (PARTITION BY cnt.criteria_id ORDER BY cnt.count DESC, cnt."user", cnt.set_cid)
                       AS INTEGER) AS cand_pos
    FROM cnt JOIN req USING (criteria_id) WHERE cnt.count >= req.req) WHERE cand_pos <= 5
