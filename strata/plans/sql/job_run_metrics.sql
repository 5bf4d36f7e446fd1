-- Per run: outcome, autoscaling, running seconds (last RUNNING visit), billed DPU-hours and cost.
WITH p AS (SELECT DISTINCT run_id, ts, state FROM job_polls),
m AS (SELECT *, lag(state) OVER (PARTITION BY run_id ORDER BY ts) AS prev,
             max(ts) OVER (PARTITION BY run_id) AS last_ts FROM p),
s AS (SELECT run_id, state, ts, last_ts FROM m WHERE prev IS NULL OR prev <> state),
v AS (SELECT run_id, state, ts,
             coalesce(lead(ts) OVER (PARTITION BY run_id ORDER BY ts), last_ts) AS end_ts FROM s),
d AS (SELECT run_id, arg_max(epoch_us(end_ts) - epoch_us(ts), ts) / 1e6 AS running_sec
      FROM v WHERE state = 'RUNNING' GROUP BY run_id),
f AS (SELECT run_id, arg_max(state, ts) AS final_state FROM job_polls GROUP BY run_id)
SELECT r.run_id, r.service, r.setup,
       CASE WHEN r.service = 'glue' AND f.final_state = 'SUCCEEDED' THEN 'success'
            WHEN r.service = 'glue' AND f.final_state IN ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPED') THEN 'failure'
            WHEN r.service = 'emr_serverless' AND f.final_state = 'SUCCESS' THEN 'success'
            WHEN r.service = 'emr_serverless' AND f.final_state = 'FAILED' THEN 'failure'
            ELSE 'unfinished' END AS outcome,
       coalesce(r.arguments['--enable-auto-scaling'] = 'true', false)
         OR coalesce(r.default_arguments['--enable-auto-scaling'] = 'true', false) AS autoscaled,
       r.execution_time_sec, d.running_sec,
       CASE WHEN r.service = 'glue' THEN round_even(coalesce(r.dpu_seconds / 3600.0,
            r.execution_time_sec / 3600.0 * r.allocated_capacity), 3) END AS dpu_hours,
       CASE WHEN r.service = 'glue' THEN round_even(coalesce(r.dpu_seconds / 3600.0,
                 r.execution_time_sec / 3600.0 * r.allocated_capacity), 3) * 0.44
            WHEN r.service = 'emr_serverless' THEN r.vcpu_hours * 0.052624 + r.memory_gb_hours * 0.0057785 END AS cost
FROM job_runs r LEFT JOIN f USING (run_id) LEFT JOIN d USING (run_id)
