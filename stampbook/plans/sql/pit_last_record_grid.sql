WITH r AS (
    SELECT DISTINCT ON (dataset, seq) dataset, seq, record_type, int_value, float_value, str_value, portfolio,
           (try_strptime(ts, ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) AT TIME ZONE 'UTC') AS record_ts
    FROM dataset_records),
rv AS (SELECT * FROM r WHERE record_ts IS NOT NULL), g AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY)) AS sim_t),
v AS (
    SELECT rv.dataset, g.sim_t, rv.seq, rv.record_ts, rv.int_value, rv.float_value, rv.str_value,
           row_number() OVER (PARTITION BY rv.dataset, g.sim_t ORDER BY rv.seq DESC) AS rn
    FROM rv JOIN g ON rv.record_ts <= g.sim_t)
SELECT dataset, sim_t, seq, record_ts, int_value, float_value, str_value FROM v WHERE rn = 1
