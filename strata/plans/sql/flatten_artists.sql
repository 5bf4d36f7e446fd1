-- One row per artist item and genre; items without genres give none.
WITH it AS (SELECT unnest(artists.items) AS a FROM artist_pages)
SELECT unnest(a.genres) AS genre, a.name AS name, a.id AS id, a.popularity AS popularity,
       a.followers.total AS followers
FROM it
