-- Distinct typed, hashed artist rows of every valid artists file, load ids by poll then path.
WITH ids AS (SELECT file_path, header,
                    CAST(row_number() OVER (ORDER BY arrived_ts, file_path) AS INTEGER) AS data_load_id
             FROM snapshot_files),
v AS (SELECT file_path, data_load_id FROM ids
      WHERE list_sort(string_split(header, '#')) = list_sort(['genre', 'name', 'id', 'popularity', 'followers']))
SELECT DISTINCT md5(r.id) AS artist_id, r.id AS artist_src_id, r.name AS artist_nm,
       CASE WHEN regexp_matches(trim(r.popularity, ' '), '^[+-]?[0-9]+$')
            THEN try_cast(trim(r.popularity, ' ') AS INTEGER) END AS artist_popularity,
       CASE WHEN regexp_matches(trim(r.followers, ' '), '^[+-]?[0-9]+$')
            THEN try_cast(trim(r.followers, ' ') AS INTEGER) END AS artist_followers,
       md5(trim(r.name, ' ') || '|' || trim(r.popularity, ' ') || '|' || trim(r.followers, ' ') || '|') AS hdif,
       v.data_load_id
FROM artist_rows r JOIN v USING (file_path)
