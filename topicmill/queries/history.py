"""Queries for loss curves, accuracy improvements and resume points across training run logs."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import history
from topicmill.sources.tables import read_table

# Extracts the step number from a checkpoint path; format() supplies the path expression.
STEP_OF_PATH_SQL = "nullif(regexp_extract(split_part(split_part({}, '_', -1), '.', 1), '^[0-9]{{1,18}}$'), '')::BIGINT"


def _load_steps_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_steps"), read_table(
        spark, data_dir, "train_runs"
    )


def loss_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's loss curve as the mean loss per ten-batch window within each epoch."""
    return history.compute_loss_curve(read_table(spark, data_dir, "train_steps"))


LOSS_WINDOW_SQL = """
SELECT run_id, epoch, batch_no // 10 * 10 + 10 AS batches_done, avg(loss) AS mean_loss
FROM (SELECT DISTINCT * FROM train_steps WHERE loss IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT batch_no) = 10
"""


def checkpoint_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's evaluations with their checkpoint file names, whether or not a checkpoint was saved."""
    steps, runs = _load_steps_and_runs(spark, data_dir)
    return history.add_checkpoint_names(history.get_evaluations(steps), runs)


CHECKPOINT_NAMES_SQL = r"""
SELECT run_id, step, accuracy,
       model_name || '_Accuracy_' || regexp_replace(printf('%.4f', accuracy), '\.(\d+?)0*$', '_\1')
                  || '_step_' || step || '.pt' AS file_name
FROM (SELECT DISTINCT * FROM train_steps WHERE accuracy BETWEEN 0 AND 100) LEFT JOIN train_runs USING (run_id)
"""


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluations that improved each run's best accuracy, with their checkpoint file names."""
    steps, runs = _load_steps_and_runs(spark, data_dir)
    return history.add_checkpoint_names(history.find_improvements(steps), runs)


BEST_CHECKPOINTS_SQL = f"""
SELECT * FROM ({CHECKPOINT_NAMES_SQL})
QUALIFY accuracy > coalesce(
    max(accuracy) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1
)
"""


def best_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate checkpoint across all runs of each model name, for testing or resuming."""
    return history.best_per_model(*_load_steps_and_runs(spark, data_dir))


BEST_RUN_PER_MODEL_SQL = f"""
SELECT model_name, count(DISTINCT runs.run_id) OVER model AS runs, count(step) OVER model AS checkpoints,
       saved.run_id, step, accuracy, file_name
FROM train_runs AS runs LEFT JOIN ({BEST_CHECKPOINTS_SQL}) AS saved ON saved.run_id = runs.run_id
WINDOW model AS (PARTITION BY model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC NULLS LAST, runs.run_id) = 1
"""


def checkpoint_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's expected start step, derived from its checkpoint path, and its first logged step."""
    return history.resume_points(*_load_steps_and_runs(spark, data_dir))


CHECKPOINT_STEPS_SQL = f"""
SELECT run_id,
       CASE WHEN train_from IS NULL THEN 'fresh' WHEN step IS NOT NULL THEN 'resumed' ELSE 'invalid' END AS status,
       step, CASE WHEN train_from IS NULL THEN 0 ELSE step + 1 END AS start_step,
       (SELECT min(logged.step) FROM train_steps AS logged WHERE logged.run_id = runs.run_id) AS first_logged
FROM (SELECT *, {STEP_OF_PATH_SQL.format("train_from")} AS step FROM train_runs) AS runs
"""
