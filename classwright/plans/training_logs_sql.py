"""DuckDB reference queries for the expected results of :mod:`classwright.plans.training_logs`."""

_EPOCHS = """(
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
    FROM (SELECT * FROM training_epochs QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_id, epoch))
)"""

EARLY_STOPPING_DECISIONS = f"""
WITH RECURSIVE epochs AS MATERIALIZED {_EPOCHS},
replay AS (
    SELECT DISTINCT run_id, 0::BIGINT AS step, NULL::INT AS last_epoch, NULL::INT AS best_epoch,
        NULL::DOUBLE AS best_val_loss, 0 AS waited
    FROM epochs
    UNION ALL
    SELECT run_id, step, epoch, if(improves, epoch, best_epoch), if(improves, val_loss, best_val_loss),
        if(improves, 0, waited + 1)
    FROM (
        SELECT e.*, best_epoch, best_val_loss, waited,
            isfinite(val_loss) AND val_loss < coalesce(best_val_loss, 'inf') AS improves
        FROM replay r JOIN epochs e ON e.run_id = r.run_id AND e.step = r.step + 1 WHERE waited < 8
    )
)
SELECT run_id, waited = 8 AS stopped, last_epoch, best_epoch, best_val_loss, logged - step AS epochs_saved
FROM replay JOIN (SELECT run_id, count(*) AS logged FROM epochs GROUP BY run_id) USING (run_id)
QUALIFY step = max(step) OVER (PARTITION BY run_id)
"""

PLATEAU_LEARNING_RATES = f"""
WITH RECURSIVE epochs AS MATERIALIZED {_EPOCHS},
replay AS (
    SELECT DISTINCT run_id, 0::BIGINT AS step, 0 AS epoch, 0.001::DOUBLE AS rate, 'inf'::DOUBLE AS best, 0 AS waited
    FROM epochs
    UNION ALL
    SELECT run_id, step, epoch, if(waited = 4, rate / 2, rate), if(improves, val_loss, best),
        if(improves, 0, waited % 4 + 1)
    FROM (
        SELECT e.*, rate, best, waited, isfinite(val_loss) AND val_loss < best - 0.0001::DOUBLE AS improves
        FROM replay r JOIN epochs e ON e.run_id = r.run_id AND e.step = r.step + 1
    )
)
SELECT run_id, epoch, rate AS learning_rate, waited = 4 AS halved FROM replay WHERE step > 0
"""

LEARNING_CURVES = f"""
SELECT run_id, epoch, split, model_id,
    CASE WHEN isfinite(loss) THEN loss END AS loss, CASE WHEN isfinite(accuracy) THEN accuracy END AS accuracy
FROM (
    SELECT run_id, epoch, 'train' AS split, model_id, loss, accuracy FROM {_EPOCHS}
    UNION ALL SELECT run_id, epoch, 'val', model_id, val_loss, val_accuracy FROM {_EPOCHS}
)
"""

BEST_VALIDATION_ACCURACIES = f"""
SELECT model_id, run_id, val_accuracy AS best_val_accuracy, epoch AS best_epoch,
    row_number() OVER (PARTITION BY model_id ORDER BY val_accuracy DESC, run_id) = 1 AS is_best_run
FROM (
    SELECT * FROM {_EPOCHS} WHERE isfinite(val_accuracy)
    QUALIFY row_number() OVER (PARTITION BY model_id, run_id ORDER BY val_accuracy DESC, epoch) = 1
)
"""
