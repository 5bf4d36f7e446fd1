-- Seconds of the last visit of each state of each run; the final visit ends at the run's last poll.
WITH p AS (SELECT DISTINCT run_id, ts, state FROM job_polls),
m AS (SELECT *, lag(state) OVER (PARTITION BY run_id ORDER BY ts) AS prev,
             max(ts) OVER (PARTITION BY run_id) AS last_ts FROM p),
s AS (SELECT run_id, state, ts, last_ts FROM m WHERE prev IS NULL OR prev <> state),
v AS (SELECT run_id, state, ts,
             coalesce(lead(ts) OVER (PARTITION BY run_id ORDER BY ts), last_ts) AS end_ts FROM s)
SELECT run_id, state, arg_max(epoch_us(end_ts) - epoch_us(ts), ts) / 1e6 AS seconds
FROM v GROUP BY run_id, state
