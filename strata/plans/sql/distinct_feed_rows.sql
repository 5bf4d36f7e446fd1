-- Rows, distinct rows and repeats removed per valid snapshot file of every feed.
WITH v AS (SELECT file_path, header FROM snapshot_files),
a AS (SELECT file_path, count(*) AS rows, count(DISTINCT (genre, name, id, popularity, followers)) AS d
      FROM artist_rows GROUP BY file_path),
b AS (SELECT file_path, count(*) AS rows, count(DISTINCT (name, album_id, release_date, total_tracks, artist_id)) AS d
      FROM album_rows GROUP BY file_path),
t AS (SELECT file_path, count(*) AS rows,
             count(DISTINCT (track_id, track_name, popularity, duration_ms, album_id, artist_id)) AS d
      FROM track_rows GROUP BY file_path),
u AS (SELECT 'artists' AS entity, * FROM a UNION ALL SELECT 'albums', * FROM b UNION ALL SELECT 'tracks', * FROM t)
SELECT u.file_path, u.rows, u.d AS distinct_rows, u.rows - u.d AS removed
FROM u JOIN v USING (file_path)
WHERE list_sort(string_split(v.header, '#')) = list_sort(CASE u.entity
          WHEN 'artists' THEN ['genre', 'name', 'id', 'popularity', 'followers']
          WHEN 'albums' THEN ['name', 'album_id', 'release_date', 'total_tracks', 'artist_id']
          ELSE ['track_id', 'track_name', 'popularity', 'duration_ms', 'album_id', 'artist_id'] END)
