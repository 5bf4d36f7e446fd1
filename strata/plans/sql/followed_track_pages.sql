-- Top-track pages whose requested artist is followed, with their track counts.
SELECT page_id, fetched_ts, requested_artist_id, CAST(len(tracks) AS INTEGER) AS tracks FROM track_pages p
WHERE p.requested_artist_id IN (SELECT unnest(artists.items).id FROM artist_pages)
