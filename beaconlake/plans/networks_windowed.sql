SELECT *, time_bucket(INTERVAL 30 MINUTE, received_at) AS window_start
FROM silver_networks
