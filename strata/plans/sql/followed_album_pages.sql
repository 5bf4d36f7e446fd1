-- Album pages whose requested artist is followed.
SELECT * FROM album_pages p
WHERE p.requested_artist_id IN (SELECT unnest(artists.items).id FROM artist_pages)
