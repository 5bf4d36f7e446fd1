-- Snapshot name, entity and date of each file path.
WITH n AS (SELECT file_path,
                  coalesce(nullif(regexp_extract(file_path, '([^/]+\.csv)/[^/]+$', 1), ''),
                           nullif(regexp_extract(file_path, '([^/]+\.csv)$', 1), '')) AS snapshot_name
           FROM snapshot_files)
SELECT file_path, snapshot_name, split_part(snapshot_name, '_', 1) AS entity,
       try_strptime(substr(snapshot_name, length(snapshot_name) - 13, 10), '%Y_%m_%d')::DATE AS snapshot_date
FROM n
