-- Successful finished runs per service and setup: time statistics, spread and mean cost.
WITH f AS (SELECT run_id, arg_max(state, ts) AS final_state FROM job_polls GROUP BY run_id),
ok AS (SELECT r.* FROM job_runs r JOIN f USING (run_id)
       WHERE r.execution_time_sec IS NOT NULL
         AND ((r.service = 'glue' AND f.final_state = 'SUCCEEDED')
           OR (r.service = 'emr_serverless' AND f.final_state = 'SUCCESS'))),
c AS (SELECT *, CASE WHEN service = 'glue' THEN round_even(coalesce(dpu_seconds / 3600.0,
                      execution_time_sec / 3600.0 * allocated_capacity), 3) * 0.44
                   ELSE vcpu_hours * 0.052624 + memory_gb_hours * 0.0057785 END AS cost FROM ok)
SELECT service, setup, count(*) AS runs, avg(execution_time_sec) AS mean_sec,
       min(execution_time_sec) AS min_sec, max(execution_time_sec) AS max_sec,
       100.0 * (max(execution_time_sec) - min(execution_time_sec)) / avg(execution_time_sec) AS spread_pct,
       avg(cost) AS mean_cost
FROM c GROUP BY service, setup
