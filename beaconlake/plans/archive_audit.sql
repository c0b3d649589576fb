WITH readable AS (
    SELECT *, row_number() OVER runs AS run, lag(written_at) OVER runs AS previous_at
    FROM archived_documents
    WHERE documents IS NOT NULL
    WINDOW runs AS (PARTITION BY bucket ORDER BY written_at, object_path)
), copies AS (
    SELECT object_path, bucket, run, unnest(documents) ->> 'scan_id' AS scan_id FROM readable
), repeats AS (
    SELECT object_path, count(*) AS repeated
    FROM copies c
    WHERE EXISTS (FROM copies e
                  WHERE e.bucket = c.bucket AND e.scan_id = c.scan_id AND e.run < c.run)
    GROUP BY object_path
)
SELECT object_path, o.bucket, run IS NOT NULL AS is_readable, len(documents) AS document_count,
       CASE WHEN run IS NOT NULL THEN coalesce(repeated, 0) END AS repeated_count,
       CASE WHEN run > 1
            THEN greatest(0, (epoch_us(r.written_at) - epoch_us(previous_at)) // 1000000 - 1800)
       END AS uncovered_seconds
FROM archive_objects o
LEFT JOIN readable r USING (object_path)
LEFT JOIN repeats USING (object_path)
