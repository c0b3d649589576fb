WITH cells AS (
    SELECT 'bronze_scans' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bronze_scans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_networks', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bronze_networks)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_stations', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bronze_stations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (is_blank), NULL) AS blank_count,
       if(is_text, count(*) FILTER (NOT is_blank AND (cell LIKE ' %' OR cell LIKE '% ')), NULL)
           AS padded_count,
       if(is_text, CAST(max(length(cell)) AS INT), NULL) AS max_length
FROM (SELECT *, trim(cell, ' ') = '' AS is_blank,
             column_name IN ('device_id', 'ssid', 'bssid', 'encryption', 'mac') AS is_text
      FROM cells)
GROUP BY table_name, column_name, is_text
