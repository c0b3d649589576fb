WITH reveals AS (
    SELECT bssid, received_at AS named_at, arg_max(ssid, id) AS resolved_ssid
    FROM silver_networks
    WHERE ssid IS NOT NULL AND received_at IS NOT NULL
    GROUP BY ALL
)
SELECT id, n.bssid, received_at, resolved_ssid, named_at
FROM silver_networks n
ASOF LEFT JOIN reveals r ON n.bssid = r.bssid AND received_at >= named_at
WHERE ssid IS NULL AND n.bssid <> '' AND received_at IS NOT NULL
