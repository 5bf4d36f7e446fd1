-- Album feed rows as read back from snapshot files: NULL comes back as ''.
SELECT file_path, coalesce(name, '') AS name, coalesce(album_id, '') AS album_id,
       coalesce(release_date, '') AS release_date, coalesce(total_tracks, '') AS total_tracks,
       coalesce(artist_id, '') AS artist_id
FROM album_rows
