WITH verdicts AS (
    SELECT DISTINCT ON (bssid) * FROM decided_labels ORDER BY labelled_at DESC, label_id DESC
)
SELECT bssid, mac, count(DISTINCT scan_id) AS scan_count,
       min(s.received_at) AS first_seen, max(s.received_at) AS last_seen
FROM silver_networks
JOIN verdicts USING (bssid)
JOIN silver_stations s USING (scan_id, channel)
WHERE is_rogue AND bssid <> '' AND mac <> ''
GROUP BY ALL
