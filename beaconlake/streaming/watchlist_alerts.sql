SELECT id, scan_id, bssid, rssi, received_at, label_id
FROM network_sightings
JOIN decided_labels USING (bssid)
WHERE labelled_at <= received_at
QUALIFY rank() OVER (PARTITION BY id ORDER BY labelled_at DESC, label_id DESC) = 1 AND is_rogue
