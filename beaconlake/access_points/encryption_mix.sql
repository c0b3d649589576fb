WITH readings AS (
    SELECT bssid, CAST(received_at AS DATE) AS day,
           coalesce(nullif(n.encryption, ''), 'UNKNOWN') AS encryption
    FROM silver_networks n
    WHERE bssid <> '' AND received_at IS NOT NULL
)
SELECT CASE WHEN day IS NULL THEN if(encryption IS NULL, 'all', 'encryption')
            ELSE if(encryption IS NULL, 'day', 'day_encryption') END AS level,
       day, encryption, count(DISTINCT bssid) AS ap_count, count(*) AS reading_count,
       ap_count / max(ap_count) OVER (PARTITION BY day) AS ap_share
FROM readings
GROUP BY CUBE (day, encryption)
HAVING reading_count > 0
