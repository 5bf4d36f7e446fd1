-- Files per arrival poll and MD5 of their sorted paths joined by '-'.
SELECT arrived_ts, count(*) AS files, md5(string_agg(file_path, '-' ORDER BY file_path)) AS fingerprint
FROM snapshot_files GROUP BY arrived_ts
