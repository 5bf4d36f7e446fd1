-- Load ids by arrival poll, then path.
SELECT file_path, CAST(row_number() OVER (ORDER BY arrived_ts, file_path) AS INTEGER) AS data_load_id,
       arrived_ts AS registered_at_poll
FROM snapshot_files
