-- State durations from launcher logs: polls owned by the latest run start above them, ordered by line.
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
  FROM p),
polls AS (SELECT run_id, log_file, line_no, strptime(t || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS ts, msg AS state
          FROM o WHERE regexp_matches(msg, '^[A-Z_]+$') AND run_id IS NOT NULL),
m AS (SELECT *, lag(state) OVER (PARTITION BY run_id ORDER BY log_file, line_no) AS prev,
             last_value(ts) OVER (PARTITION BY run_id ORDER BY log_file, line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_ts
      FROM polls),
s AS (SELECT * FROM m WHERE prev IS NULL OR prev <> state),
v AS (SELECT run_id, state, log_file, line_no, ts,
             coalesce(lead(ts) OVER (PARTITION BY run_id ORDER BY log_file, line_no), last_ts) AS end_ts FROM s)
SELECT run_id, state, arg_max(epoch_us(end_ts) - epoch_us(ts), (log_file, line_no)) / 1e6 AS seconds
FROM v GROUP BY run_id, state
