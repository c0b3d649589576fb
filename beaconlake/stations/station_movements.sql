WITH places AS (
    SELECT mac, time_bucket(INTERVAL 10 MINUTE, received_at) AS slot,
           first(device_id ORDER BY rssi DESC, id) AS place
    FROM sensor_stations
    WHERE mac <> '' AND received_at IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT mac, place AS from_device, lead(place) OVER route AS to_device
    FROM places
    WINDOW route AS (PARTITION BY mac ORDER BY slot)
    QUALIFY lead(slot) OVER route <= slot + INTERVAL 30 MINUTE AND to_device <> from_device
)
SELECT from_device, to_device, count(*) AS move_count, count(DISTINCT mac) AS station_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_device) AS share
FROM moves
GROUP BY from_device, to_device
