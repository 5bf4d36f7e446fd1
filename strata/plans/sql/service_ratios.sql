-- Per setup with both services: capacity-billed over resource-billed mean time and mean cost.
WITH f AS (SELECT run_id, arg_max(state, ts) AS final_state FROM job_polls GROUP BY run_id),
ok AS (SELECT r.* FROM job_runs r JOIN f USING (run_id)
       WHERE r.execution_time_sec IS NOT NULL
         AND ((r.service = 'glue' AND f.final_state = 'SUCCEEDED')
           OR (r.service = 'emr_serverless' AND f.final_state = 'SUCCESS'))),
c AS (SELECT *, CASE WHEN service = 'glue' THEN round_even(coalesce(dpu_seconds / 3600.0,
                      execution_time_sec / 3600.0 * allocated_capacity), 3) * 0.44
                   ELSE vcpu_hours * 0.052624 + memory_gb_hours * 0.0057785 END AS cost FROM ok),
g AS (SELECT service, setup, avg(execution_time_sec) AS mean_sec, avg(cost) AS mean_cost FROM c GROUP BY ALL)
SELECT a.setup,
       CASE WHEN b.mean_sec <> 0 THEN a.mean_sec / b.mean_sec END AS time_ratio,
       CASE WHEN b.mean_cost <> 0 THEN a.mean_cost / b.mean_cost END AS cost_ratio
FROM g a JOIN g b ON a.setup = b.setup AND a.service = 'glue' AND b.service = 'emr_serverless'
