-- First and last parsable follower count of each artist over the dates of the valid snapshots.
WITH v AS (SELECT file_path, strptime(regexp_extract(file_path, '([0-9_]{10})\.csv/', 1), '%Y_%m_%d')::DATE AS dt FROM snapshot_files
           WHERE list_sort(string_split(header, '#')) = list_sort(['genre', 'name', 'id', 'popularity', 'followers'])),
daily AS (SELECT id, dt, max(try_cast(trim(followers, ' ') AS INTEGER)) AS n FROM artist_rows JOIN v USING (file_path)
          WHERE id IS NOT NULL AND regexp_matches(trim(followers, ' '), '^[+-]?[0-9]+$') AND try_cast(trim(followers, ' ') AS INTEGER) IS NOT NULL
          GROUP BY id, dt)
SELECT id, min(dt) AS first_dt, max(dt) AS last_dt, arg_min(n, dt) AS first_followers, arg_max(n, dt) AS last_followers,
       (arg_max(n, dt)::BIGINT - arg_min(n, dt)) / date_diff('day', min(dt), max(dt))::DOUBLE AS per_day
FROM daily GROUP BY id HAVING count(*) > 1
