-- Year, year-month or full date text completed to a date; year 0000 or other shapes give NULL.
WITH d AS (SELECT DISTINCT release_date, trim(release_date, ' ') AS t FROM album_rows WHERE release_date IS NOT NULL)
SELECT release_date,
       CASE WHEN t LIKE '0000%' THEN NULL
            WHEN regexp_matches(t, '^[0-9]{4}$') THEN try_strptime(t || '-01-01', '%Y-%m-%d')::DATE
            WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(t || '-01', '%Y-%m-%d')::DATE
            WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d')::DATE
       END AS release_dt
FROM d
