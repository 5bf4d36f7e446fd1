-- One row per album item, crediting only the first listed artist.
WITH it AS (SELECT unnest(items) AS a FROM album_pages)
SELECT a.name AS name, a.id AS album_id, a.release_date AS release_date, a.total_tracks AS total_tracks,
       a.artists[1].id AS artist_id
FROM it
