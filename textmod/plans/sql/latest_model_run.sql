SELECT experiment, run_id, interval_start, finished_at, model_path, f1_score, precision, recall, auc
FROM training_runs WHERE status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY finished_at DESC NULLS LAST, run_id DESC) = 1
