WITH readings AS (
    SELECT mac, CAST(received_at AS DATE) AS day,
           CAST(min(received_at) OVER (PARTITION BY mac) AS DATE) AS cohort_day,
           substr(mac, 2, 1) IN ('2', '6', 'A', 'E') AS is_randomized
    FROM silver_stations
    WHERE mac <> '' AND received_at IS NOT NULL
)
SELECT cohort_day, is_randomized, CAST(day - cohort_day AS INT) AS day_offset,
       count(DISTINCT mac) AS station_count,
       max(station_count) OVER (PARTITION BY cohort_day, is_randomized) AS cohort_size,
       station_count / cohort_size AS return_share
FROM readings
GROUP BY cohort_day, is_randomized, day_offset
