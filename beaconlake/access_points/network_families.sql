WITH RECURSIVE uses AS (
    SELECT DISTINCT bssid, ssid FROM silver_networks WHERE bssid <> ''
), spokes AS (
    SELECT bssid AS a, min(bssid) OVER (PARTITION BY ssid) AS b FROM uses WHERE ssid IS NOT NULL
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reach (bssid, origin) AS (
    SELECT bssid, bssid FROM uses WHERE bssid NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = bssid WHERE b > origin
)
SELECT DISTINCT bssid, family_id,
       count(DISTINCT bssid) OVER (PARTITION BY family_id) AS bssid_count,
       count(DISTINCT ssid) OVER (PARTITION BY family_id) AS ssid_count
FROM (SELECT bssid, min(origin) AS family_id FROM reach GROUP BY bssid)
JOIN uses USING (bssid)
