SELECT id, timestamp AS last_batch, (1750118430000 - timestamp) / 1000.0 AS age_seconds,
       (1750118430000 - timestamp) / 1000.0 > 60 AS is_stale
FROM last_batch_processing_time
