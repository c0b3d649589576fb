WITH flagged AS (
    SELECT DISTINCT ssid, window_start, bssid FROM gold_network_metrics WHERE is_suspicious
)
SELECT DISTINCT ON (ssid, window_start, f.bssid) ssid, window_start, f.bssid, label_id,
       CASE is_rogue WHEN true THEN 'rogue' WHEN false THEN 'cleared' ELSE 'unreviewed' END
           AS verdict
FROM flagged f
LEFT JOIN decided_labels l ON l.bssid = f.bssid AND labelled_at < window_start + INTERVAL 30 MINUTE
ORDER BY labelled_at DESC, label_id DESC
