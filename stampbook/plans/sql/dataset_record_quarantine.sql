SELECT dataset, seq, record_type, reason FROM (
    SELECT dataset, seq, record_type, CASE
        WHEN record_type NOT IN ('int', 'private_int', 'float', 'private_float', 'string', 'json', 'portfolio', 'bytes')
            THEN 'unknown_type'
        WHEN (record_type = 'int' AND int_value IS NULL)
          OR (record_type = 'private_int' AND (int_value IS NULL OR salt IS NULL))
          OR (record_type = 'float' AND float_value IS NULL)
          OR (record_type = 'private_float' AND (float_value IS NULL OR salt IS NULL))
          OR (record_type IN ('string', 'json') AND str_value IS NULL)
          OR (record_type = 'portfolio' AND portfolio IS NULL)
          OR (record_type = 'bytes' AND bin_value IS NULL) THEN 'null_payload'
        WHEN record_type IN ('int', 'private_int') AND int_value < 0 THEN 'negative_int'
        WHEN record_type IN ('float', 'private_float') AND (isnan(float_value) OR isinf(float_value)) THEN 'not_finite'
        WHEN record_type = 'portfolio' AND len(list_filter(portfolio, lambda e: e.id IS NULL OR e.weight IS NULL
                                                           OR isnan(e.weight) OR isinf(e.weight))) > 0 THEN 'bad_weight'
        WHEN record_type IN ('float', 'private_float') AND abs(float_value * 1e9) >= 9e18 THEN 'out_of_range'
        WHEN record_type = 'portfolio' AND len(list_filter(portfolio, lambda e: abs(e.weight * 1e9) >= 9e18)) > 0
            THEN 'out_of_range'
    END AS reason FROM dataset_records) WHERE reason IS NOT NULL
