WITH radios AS (
    SELECT *
    FROM (SELECT device_id, window_start, channel, bssid FROM sensor_networks WHERE bssid <> ''
          UNION BY NAME
          SELECT device_id, window_start, channel, mac FROM sensor_stations WHERE mac <> '')
    WHERE channel BETWEEN 1 AND 14
)
SELECT device_id, window_start, used.channel,
       count(DISTINCT bssid) FILTER (radios.channel = used.channel) AS ap_count,
       count(DISTINCT mac) FILTER (radios.channel = used.channel) AS station_count,
       count(DISTINCT bssid) FILTER (abs(radios.channel - used.channel) <= 4)
           AS overlapping_ap_count
FROM (SELECT DISTINCT device_id, window_start, channel FROM radios) used
JOIN radios USING (device_id, window_start)
GROUP BY ALL
