-- Cost from billed usage: 0.44 per DPU-hour; 0.052624 per vCPU-hour plus 0.0057785 per GB-hour.
SELECT run_id, service,
       CASE WHEN service = 'glue' THEN round_even(coalesce(dpu_seconds / 3600.0,
                 execution_time_sec / 3600.0 * allocated_capacity), 3) * 0.44
            WHEN service = 'emr_serverless' THEN vcpu_hours * 0.052624 + memory_gb_hours * 0.0057785 END AS cost
FROM job_runs
