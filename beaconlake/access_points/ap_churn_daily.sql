WITH days AS (
    SELECT DISTINCT bssid, CAST(received_at AS DATE) AS day
    FROM silver_networks
    WHERE bssid <> '' AND received_at IS NOT NULL
), marked AS (
    SELECT day, EXISTS (FROM days e WHERE e.bssid = d.bssid AND e.day < d.day) AS known,
           EXISTS (FROM days e WHERE e.bssid = d.bssid AND e.day = d.day - 1) AS stayed
    FROM days d
)
SELECT day, count(*) AS active_count, count(*) FILTER (NOT known) AS new_count,
       count(*) FILTER (known AND NOT stayed) AS returned_count,
       (SELECT count(*) FROM days e WHERE e.day = m.day - 1) - count(*) FILTER (stayed)
           AS gone_count
FROM marked m
GROUP BY day
