-- Header names against the entity's columns: valid when exactly equal as sets with no repeats.
WITH n AS (SELECT file_path, string_split(header, '#') AS h,
                  split_part(coalesce(nullif(regexp_extract(file_path, '([^/]+\.csv)/[^/]+$', 1), ''),
                                      regexp_extract(file_path, '([^/]+\.csv)$', 1)), '_', 1) AS entity
           FROM snapshot_files),
e AS (SELECT *, CASE entity
          WHEN 'artists' THEN ['genre', 'name', 'id', 'popularity', 'followers']
          WHEN 'albums' THEN ['name', 'album_id', 'release_date', 'total_tracks', 'artist_id']
          WHEN 'tracks' THEN ['track_id', 'track_name', 'popularity', 'duration_ms', 'album_id', 'artist_id']
          ELSE []::VARCHAR[] END AS cols FROM n),
d AS (SELECT file_path, h, cols,
             list_sort(list_distinct(list_filter(cols, lambda c: NOT list_contains(h, c)))) AS missing,
             list_sort(list_distinct(list_filter(h, lambda c: NOT list_contains(cols, c)))) AS extra FROM e)
SELECT file_path, len(missing) = 0 AND len(extra) = 0 AND len(h) = len(cols) AND len(cols) > 0 AS valid,
       missing, extra
FROM d
