WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY device_id) AS size
    FROM (SELECT DISTINCT device_id, bssid FROM sensor_networks WHERE bssid <> '')
)
SELECT a.device_id AS device_a, b.device_id AS device_b, a.size AS count_a, b.size AS count_b,
       count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM heard a
JOIN heard b USING (bssid)
WHERE a.device_id < b.device_id
GROUP BY a.device_id, b.device_id, a.size, b.size
