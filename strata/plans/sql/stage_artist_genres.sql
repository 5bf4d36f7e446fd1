-- Distinct artist-genre bridge rows of every valid artists file; nothing trimmed.
WITH ids AS (SELECT file_path, header,
                    CAST(row_number() OVER (ORDER BY arrived_ts, file_path) AS INTEGER) AS data_load_id
             FROM snapshot_files),
v AS (SELECT file_path, data_load_id FROM ids
      WHERE list_sort(string_split(header, '#')) = list_sort(['genre', 'name', 'id', 'popularity', 'followers']))
SELECT DISTINCT md5(r.genre) AS genre_id, md5(r.id) AS artist_id, md5(r.genre || '|' || r.id || '|') AS hdif,
       v.data_load_id
FROM artist_rows r JOIN v USING (file_path)
WHERE r.genre IS NOT NULL AND r.id IS NOT NULL
