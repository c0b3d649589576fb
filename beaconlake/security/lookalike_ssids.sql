-- DuckDB's levenshtein counts bytes, so single edits are spelled out on code points.
WITH heard AS (
    SELECT DISTINCT scan_id, ssid,
           translate(ssid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM silver_networks
), pairs AS (
    SELECT one.ssid AS a, other.ssid AS b, one.folded = other.folded AS same_letters,
           count(*) AS scan_count
    FROM heard one
    JOIN heard other USING (scan_id)
    WHERE one.ssid < other.ssid AND abs(length(one.ssid) - length(other.ssid)) <= 1
    GROUP BY ALL
)
SELECT a AS ssid_a, b AS ssid_b, if(same_letters, 'case', 'edit') AS kind, scan_count
FROM pairs
WHERE same_letters OR list_bool_or([
    left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                                 OR substr(a, i + 1) = substr(b, i + 2))
    FOR i IN range(length(a) + 1)
])
