-- Poll lines of launcher logs, each owned by the nearest run start line above it in its file.
WITH p AS (
  SELECT log_file, line_no,
         regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - ([A-Za-z]+) - (.*)$', 1) AS t,
         regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - ([A-Za-z]+) - (.*)$', 3) AS msg
  FROM run_log_lines
  WHERE regexp_matches(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - ([A-Za-z]+) - (.*)$')),
o AS (
  SELECT *, last_value(CASE WHEN regexp_matches(msg, '^Job Run started\. Job Run ID: (.*)$')
                            THEN trim(regexp_extract(msg, '^Job Run started\. Job Run ID: (.*)$', 1), ' ') END
                       IGNORE NULLS) OVER (PARTITION BY log_file ORDER BY line_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM p)
SELECT log_file, line_no, run_id, strptime(t || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS ts, msg AS state
FROM o WHERE regexp_matches(msg, '^[A-Z_]+$') AND run_id IS NOT NULL
