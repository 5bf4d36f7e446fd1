-- DPU-hours of capacity-billed runs (3 decimals, ties to even); resource hours copied.
SELECT run_id, service,
       CASE WHEN service = 'glue' THEN round_even(coalesce(dpu_seconds / 3600.0,
            execution_time_sec / 3600.0 * allocated_capacity), 3) END AS dpu_hours,
       vcpu_hours, memory_gb_hours
FROM job_runs
