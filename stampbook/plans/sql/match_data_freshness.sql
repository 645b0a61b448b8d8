SELECT max(timestamp) AS data_freshness_timestamp FROM last_batch_processing_time
