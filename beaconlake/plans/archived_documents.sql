-- One row per archived file; `documents` is null unless the body is a whole array of objects.
SELECT object_path, bucket, written_at,
       CASE WHEN len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)
            THEN elements END AS documents
FROM (SELECT *, CASE WHEN try(json_type(body)) = 'ARRAY' THEN json_extract(body, '$[*]') END
                AS elements
      FROM archive_objects)
