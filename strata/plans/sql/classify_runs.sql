-- Outcome by the state of the latest poll; autoscaled when either argument map says exactly 'true'.
WITH f AS (SELECT run_id, arg_max(state, ts) AS final_state FROM job_polls GROUP BY run_id)
SELECT r.run_id, f.final_state,
       CASE WHEN r.service = 'glue' AND f.final_state = 'SUCCEEDED' THEN 'success'
            WHEN r.service = 'glue' AND f.final_state IN ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPED') THEN 'failure'
            WHEN r.service = 'emr_serverless' AND f.final_state = 'SUCCESS' THEN 'success'
            WHEN r.service = 'emr_serverless' AND f.final_state = 'FAILED' THEN 'failure'
            ELSE 'unfinished' END AS outcome,
       coalesce(r.arguments['--enable-auto-scaling'] = 'true', false)
         OR coalesce(r.default_arguments['--enable-auto-scaling'] = 'true', false) AS autoscaled
FROM job_runs r LEFT JOIN f USING (run_id)
