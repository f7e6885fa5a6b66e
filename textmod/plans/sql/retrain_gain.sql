WITH done AS (SELECT * FROM training_runs WHERE status = 'FINISHED'),
w AS (
  SELECT experiment, run_id, finished_at, f1_score, precision, recall, auc,
         lag(run_id) OVER o AS previous_run_id, lag(f1_score) OVER o AS pf1, lag(precision) OVER o AS pp,
         lag(recall) OVER o AS pr, lag(auc) OVER o AS pa
  FROM done WINDOW o AS (PARTITION BY experiment ORDER BY finished_at NULLS FIRST, run_id)
)
SELECT experiment, run_id, previous_run_id, finished_at, f1_score - pf1 AS f1_delta, precision - pp AS precision_delta,
       recall - pr AS recall_delta, auc - pa AS auc_delta
FROM w WHERE previous_run_id IS NOT NULL
