-- Newest row of each artist id across valid artists files, with the genres of that file.
-- NULL text ranks below any text in the tie-break.
WITH ids AS (SELECT file_path, header,
                    CAST(row_number() OVER (ORDER BY arrived_ts, file_path) AS INTEGER) AS data_load_id,
                    try_strptime(substr(regexp_extract(file_path, '([^/]+\.csv)/[^/]+$', 1),
                                        length(regexp_extract(file_path, '([^/]+\.csv)/[^/]+$', 1)) - 13, 10),
                                 '%Y_%m_%d')::DATE AS snapshot_date
             FROM snapshot_files),
v AS (SELECT * FROM ids
      WHERE list_sort(string_split(header, '#')) = list_sort(['genre', 'name', 'id', 'popularity', 'followers'])),
r AS (SELECT a.*, v.data_load_id, v.snapshot_date FROM artist_rows a JOIN v USING (file_path)),
w AS (SELECT id, arg_max((snapshot_date, data_load_id, name, popularity, followers),
                         (snapshot_date, data_load_id, name IS NOT NULL, name, popularity IS NOT NULL,
                          popularity, followers IS NOT NULL, followers)) AS b
      FROM r GROUP BY id),
g AS (SELECT id, data_load_id, list_sort(list_distinct(list(genre) FILTER (WHERE genre IS NOT NULL))) AS genres
      FROM r GROUP BY id, data_load_id)
SELECT w.id, w.b[3] AS name, w.b[4] AS popularity, w.b[5] AS followers, w.b[1] AS snapshot_date,
       coalesce(g.genres, []) AS genres
FROM w LEFT JOIN g ON g.id IS NOT DISTINCT FROM w.id AND g.data_load_id = w.b[2]
