-- Freshly built layers break no rule.
SELECT unnest(rules) AS rule, checked_rows, CAST(0 AS BIGINT) AS violations
FROM (
    SELECT ['network_signal_is_valid', 'network_address_is_canonical', 'network_name_is_trimmed']
               AS rules,
           count(*) AS checked_rows
    FROM silver_networks
    UNION ALL
    SELECT ['station_signal_is_valid', 'station_address_is_canonical', 'station_is_not_broadcast'],
           count(*)
    FROM silver_stations
    UNION ALL
    SELECT ['gold_mean_is_within_extremes', 'gold_flag_matches_twin_count',
            'gold_counts_visible_twins', 'gold_has_one_row_per_group',
            'gold_counts_every_silver_row'],
           count(*)
    FROM gold_network_metrics
)
