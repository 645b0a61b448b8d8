WITH _rows AS (
  SELECT lower("user") AS "user", lower(set_cid) AS set_cid, object_cid, "timestamp" FROM event_add_set_object
), _g0 AS (
  SELECT "user", set_cid, count(*) AS n_objects, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
    sum(('0x' || substr(_h, 1, 4))::BIGINT)::HUGEINT AS _s0,
    sum(('0x' || substr(_h, 5, 4))::BIGINT)::HUGEINT AS _s1,
    sum(('0x' || substr(_h, 9, 4))::BIGINT)::HUGEINT AS _s2,
    sum(('0x' || substr(_h, 13, 4))::BIGINT)::HUGEINT AS _s3,
    sum(('0x' || substr(_h, 17, 4))::BIGINT)::HUGEINT AS _s4,
    sum(('0x' || substr(_h, 21, 4))::BIGINT)::HUGEINT AS _s5,
    sum(('0x' || substr(_h, 25, 4))::BIGINT)::HUGEINT AS _s6,
    sum(('0x' || substr(_h, 29, 4))::BIGINT)::HUGEINT AS _s7,
    sum(('0x' || substr(_h, 33, 4))::BIGINT)::HUGEINT AS _s8,
    sum(('0x' || substr(_h, 37, 4))::BIGINT)::HUGEINT AS _s9,
    sum(('0x' || substr(_h, 41, 4))::BIGINT)::HUGEINT AS _s10,
    sum(('0x' || substr(_h, 45, 4))::BIGINT)::HUGEINT AS _s11,
    sum(('0x' || substr(_h, 49, 4))::BIGINT)::HUGEINT AS _s12,
    sum(('0x' || substr(_h, 53, 4))::BIGINT)::HUGEINT AS _s13,
    sum(('0x' || substr(_h, 57, 4))::BIGINT)::HUGEINT AS _s14,
    sum(('0x' || substr(_h, 61, 4))::BIGINT)::HUGEINT AS _s15
  FROM (SELECT *, lpad(regexp_replace(lower(object_cid), '^0x', ''), 64, '0') AS _h FROM _rows)
  GROUP BY "user", set_cid
),
_k0 AS (SELECT *, _s15 AS _c15 FROM _g0),
_k1 AS (SELECT *, _s14 + (_c15 >> 16) AS _c14 FROM _k0),
_k2 AS (SELECT *, _s13 + (_c14 >> 16) AS _c13 FROM _k1),
_k3 AS (SELECT *, _s12 + (_c13 >> 16) AS _c12 FROM _k2),
_k4 AS (SELECT *, _s11 + (_c12 >> 16) AS _c11 FROM _k3),
_k5 AS (SELECT *, _s10 + (_c11 >> 16) AS _c10 FROM _k4),
_k6 AS (SELECT *, _s9 + (_c10 >> 16) AS _c9 FROM _k5),
_k7 AS (SELECT *, _s8 + (_c9 >> 16) AS _c8 FROM _k6),
_k8 AS (SELECT *, _s7 + (_c8 >> 16) AS _c7 FROM _k7),
_k9 AS (SELECT *, _s6 + (_c7 >> 16) AS _c6 FROM _k8),
_k10 AS (SELECT *, _s5 + (_c6 >> 16) AS _c5 FROM _k9),
_k11 AS (SELECT *, _s4 + (_c5 >> 16) AS _c4 FROM _k10),
_k12 AS (SELECT *, _s3 + (_c4 >> 16) AS _c3 FROM _k11),
_k13 AS (SELECT *, _s2 + (_c3 >> 16) AS _c2 FROM _k12),
_k14 AS (SELECT *, _s1 + (_c2 >> 16) AS _c1 FROM _k13),
_k15 AS (SELECT *, _s0 + (_c1 >> 16) AS _c0 FROM _k14)
SELECT "user", set_cid, n_objects, first_ts, last_ts, '0x' || coalesce(nullif(ltrim(concat(printf('%04x', (_c0 & 65535)::BIGINT), printf('%04x', (_c1 & 65535)::BIGINT), printf('%04x', (_c2 & 65535)::BIGINT), printf('%04x', (_c3 & 65535)::BIGINT), printf('%04x', (_c4 & 65535)::BIGINT), printf('%04x', (_c5 & 65535)::BIGINT), printf('%04x', (_c6 & 65535)::BIGINT), printf('%04x', (_c7 & 65535)::BIGINT), printf('%04x', (_c8 & 65535)::BIGINT), printf('%04x', (_c9 & 65535)::BIGINT), printf('%04x', (_c10 & 65535)::BIGINT), printf('%04x', (_c11 & 65535)::BIGINT), printf('%04x', (_c12 & 65535)::BIGINT), printf('%04x', (_c13 & 65535)::BIGINT), printf('%04x', (_c14 & 65535)::BIGINT), printf('%04x', (_c15 & 65535)::BIGINT)), '0'), ''), '0') AS cid_sum
FROM _k15
