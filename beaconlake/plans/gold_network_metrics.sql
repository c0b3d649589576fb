SELECT stats.*, coalesce(bssid_count > 1, false) AS is_suspicious, bssid_count AS ssid_bssid_count
FROM ap_window_stats stats
LEFT JOIN ssid_bssid_counts USING (ssid, window_start)
