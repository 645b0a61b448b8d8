WITH r AS (
    SELECT DISTINCT ON (dataset, seq) dataset, seq, ts, str_value
    FROM dataset_records WHERE record_type = 'json'),
checked AS (
    SELECT *, CASE WHEN coalesce(json_valid(str_value), false) THEN json_type(str_value) = 'OBJECT' ELSE false END
              AS is_object
    FROM r),
entries AS (
    SELECT c.dataset, c.seq, c.ts, e.key, e.type, e.atom, e.id
    FROM checked c, json_each(CASE WHEN c.is_object THEN c.str_value ELSE '{}' END) e
    WHERE c.is_object),
last_entries AS (
    -- A key given twice keeps its last value.
    SELECT dataset, seq, ts, key, arg_max(struct_pack(type := type, atom := atom), id) AS v
    FROM entries GROUP BY dataset, seq, ts, key)
SELECT dataset, seq, ts, key,
       CASE WHEN v.type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(v.atom AS DOUBLE) END AS value,
       true AS parsed
FROM last_entries
UNION ALL
SELECT dataset, seq, ts, NULL AS key, NULL::DOUBLE AS value, false AS parsed FROM checked WHERE NOT is_object
