WITH sets AS (
  SELECT lower(user) AS user, lower(set_cid) AS set_cid, count(*) AS n_objects, max(timestamp) AS completed,
         string_agg(lower(object_cid), ',' ORDER BY lower(object_cid)) AS content
  FROM event_add_set_object GROUP BY 1, 2
), ranked AS (
  SELECT *, first_value(user) OVER w AS original_user, first_value(set_cid) OVER w AS original_set_cid,
         first_value(completed) OVER w AS original_completed
  FROM sets WINDOW w AS (PARTITION BY content ORDER BY completed, user, set_cid)
)
SELECT user, set_cid, original_user, original_set_cid, n_objects, completed, original_completed
FROM ranked WHERE user <> original_user
