WITH bounds AS (
  SELECT experiment, min(interval_start) AS first_slot, max(interval_start) AS last_slot
  FROM training_runs GROUP BY experiment
),
slots AS (
  SELECT experiment, unnest(generate_series(first_slot, last_slot, INTERVAL 6 HOUR)) AS interval_start FROM bounds
),
per AS (
  SELECT experiment, interval_start, count(*) AS runs,
         count(*) FILTER (WHERE status = 'FINISHED') AS finished_runs,
         count(*) FILTER (WHERE status = 'RUNNING') AS running
  FROM training_runs GROUP BY 1, 2
)
SELECT s.experiment, s.interval_start, coalesce(per.runs, 0) AS runs, coalesce(per.finished_runs, 0) AS finished_runs,
       CASE WHEN coalesce(per.finished_runs, 0) > 0 THEN 'done'
            WHEN coalesce(per.running, 0) > 0 THEN 'running'
            WHEN coalesce(per.runs, 0) > 0 THEN 'failed'
            ELSE 'missing' END AS state
FROM slots s LEFT JOIN per USING (experiment, interval_start)
