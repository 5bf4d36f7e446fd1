-- One row per track with its album id and first credited artist.
WITH it AS (SELECT unnest(tracks) AS t FROM track_pages)
SELECT t.id AS track_id, t.name AS track_name, t.popularity AS popularity, t.duration_ms AS duration_ms,
       t.album.id AS album_id, t.artists[1].id AS artist_id
FROM it
