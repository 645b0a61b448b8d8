WITH p AS (SELECT dataset, seq, ts, try_strptime(ts, ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) AS t FROM dataset_records)
SELECT dataset, seq, ts, (t AT TIME ZONE 'UTC') AS ts_utc, epoch_us(t) // 1000 AS epoch_ms,
       epoch_us(t) // 1000000 AS epoch_s
FROM p
