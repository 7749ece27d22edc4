SELECT station_id, dataset_code, date, value, quality_code, modified_ts FROM daily_values
QUALIFY row_number() OVER (PARTITION BY station_id, dataset_code, date
                           ORDER BY modified_ts DESC NULLS LAST, quality_code DESC NULLS LAST,
                                    value DESC NULLS LAST) = 1
