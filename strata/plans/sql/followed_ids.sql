-- Distinct non-NULL ids of all followed artists.
SELECT DISTINCT id FROM (SELECT unnest(artists.items).id AS id FROM artist_pages) WHERE id IS NOT NULL
