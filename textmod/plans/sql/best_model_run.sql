SELECT experiment, run_id, interval_start, model_path, auc, f1_score
FROM training_runs WHERE status = 'FINISHED' AND auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment
                           ORDER BY auc DESC, f1_score DESC NULLS LAST, finished_at DESC NULLS LAST, run_id DESC) = 1
