-- Distinct typed track rows of every valid tracks file, album and artist resolved independently.
WITH ids AS (SELECT file_path, header,
                    CAST(row_number() OVER (ORDER BY arrived_ts, file_path) AS INTEGER) AS data_load_id
             FROM snapshot_files),
va AS (SELECT file_path FROM ids
       WHERE list_sort(string_split(header, '#')) = list_sort(['genre', 'name', 'id', 'popularity', 'followers'])),
vb AS (SELECT file_path FROM ids
       WHERE list_sort(string_split(header, '#')) = list_sort(['name', 'album_id', 'release_date', 'total_tracks', 'artist_id'])),
vt AS (SELECT file_path, data_load_id FROM ids
       WHERE list_sort(string_split(header, '#')) = list_sort(['track_id', 'track_name', 'popularity', 'duration_ms', 'album_id', 'artist_id'])),
ak AS (SELECT DISTINCT md5(id) AS k FROM artist_rows JOIN va USING (file_path) WHERE id IS NOT NULL),
bk AS (SELECT DISTINCT md5(album_id) AS k FROM album_rows JOIN vb USING (file_path) WHERE album_id IS NOT NULL),
r AS (SELECT t.*, vt.data_load_id, coalesce(bk.k, '-1') AS al, coalesce(ak.k, '-1') AS ar
      FROM track_rows t JOIN vt USING (file_path)
      LEFT JOIN bk ON bk.k = md5(t.album_id) LEFT JOIN ak ON ak.k = md5(t.artist_id))
SELECT DISTINCT md5(track_id) AS track_id, al AS album_id, ar AS artist_id, track_id AS track_src_id,
       track_name AS track_nm,
       CASE WHEN regexp_matches(trim(popularity, ' '), '^[+-]?[0-9]+$')
            THEN try_cast(trim(popularity, ' ') AS INTEGER) END AS track_popularity,
       CASE WHEN regexp_matches(trim(duration_ms, ' '), '^[+-]?[0-9]+$')
            THEN try_cast(trim(duration_ms, ' ') AS INTEGER) END AS duration_ms,
       md5(ar || '|' || al || '|' || trim(track_name, ' ') || '|' || trim(popularity, ' ') || '|'
           || trim(duration_ms, ' ') || '|') AS hdif,
       data_load_id
FROM r
