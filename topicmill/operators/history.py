"""Analysis of training logs.

A log has one row per update: ``run_id``, ``step``, ``epoch``, ``batch_no``, ``loss`` and,
on evaluated steps, ``accuracy`` in percent. Rows may be missing or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.naming import checkpoint_name, checkpoint_step
from topicmill.operators.ranking import order_by_id, with_preceding_aggregate

LOSS_WINDOW = 10
_IS_EVALUATION = "accuracy BETWEEN 0 AND 100"


def compute_loss_curve(steps_df: DataFrame, window: int = LOSS_WINDOW) -> DataFrame:
    """Compute the mean loss over tumbling windows of ``window`` batches per epoch, dropping incomplete windows."""
    # When a window fits in a 64-bit mask, counting bits avoids the shuffle of a distinct count.
    count_sql = (
        f"bit_count(bit_or(1L << int(pmod(batch_no, {window}))))"
        if window < 64
        else "count(DISTINCT batch_no)"
    )
    return (
        steps_df.filter("loss IS NOT NULL")
        .select("run_id", "step", "epoch", "batch_no", "loss")
        .distinct()
        .groupBy(
            "run_id",
            "epoch",
            F.expr(f"batch_no - pmod(batch_no, {window:d}) + {window} AS batches_done"),
        )
        .agg(F.expr("avg(loss) AS mean_loss"), F.expr(f"{count_sql} AS present"))
        .filter(f"present = {window}")
        .drop("present")
    )


def get_evaluations(steps_df: DataFrame) -> DataFrame:
    """Return the deduplicated ``run_id``, ``step`` and ``accuracy`` of the evaluated steps."""
    return (
        steps_df.filter(_IS_EVALUATION).select("run_id", "step", "accuracy").distinct()
    )


def find_improvements(steps_df: DataFrame) -> DataFrame:
    """Return each run's first evaluation and every one that is strictly better than all earlier ones."""
    evals_df = with_preceding_aggregate(
        get_evaluations(steps_df), ["run_id"], order_by_id("step"), "max", "accuracy"
    )
    return evals_df.filter("earlier_max IS NULL OR accuracy > earlier_max").drop(
        "earlier_max"
    )


def _file_name() -> Column:
    return checkpoint_name(F.col("model_name"), F.col("accuracy"), F.col("step")).alias(
        "file_name"
    )


def add_checkpoint_names(evals_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add the checkpoint ``file_name`` for each evaluation; null for an unknown run."""
    joined_df = evals_df.join(runs_df.select("run_id", "model_name"), "run_id", "left")
    return joined_df.select(*evals_df.columns, _file_name())


def best_per_model(steps_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the run count, checkpoint count and most accurate checkpoint per model name.

    Ties are broken by the lowest ``run_id``.
    """
    run_stats_df = (
        find_improvements(steps_df)
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS checkpoints"),
            F.expr("max(step) AS step"),
            F.expr("max(accuracy) AS accuracy"),
        )
    )
    return (
        runs_df.join(run_stats_df, "run_id", "left")
        .groupBy("model_name")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("coalesce(sum(checkpoints), 0) AS checkpoints"),
            F.expr(
                "min(struct(-accuracy, run_id, step, accuracy)) FILTER (WHERE accuracy IS NOT NULL) AS best"
            ),
        )
        .select(
            "model_name",
            "runs",
            "checkpoints",
            "best.run_id",
            "best.step",
            "best.accuracy",
        )
        .select("*", _file_name())
    )


def resume_points(steps_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's start step, derived from its ``train_from`` path, and its first logged step."""
    first_logged_df = steps_df.groupBy("run_id").agg(
        F.expr("min(step) AS first_logged")
    )
    start_steps_df = runs_df.withColumn(
        "step", checkpoint_step(F.col("train_from"))
    ).selectExpr(
        "run_id",
        "CASE WHEN train_from IS NULL THEN 'fresh' WHEN step IS NULL THEN 'invalid' ELSE 'resumed' END AS status",
        "step",
        "if(train_from IS NULL, 0, step + 1) AS start_step",
    )
    return start_steps_df.join(first_logged_df, "run_id", "left")


def run_progress(unique_steps_df: DataFrame) -> DataFrame:
    """Summarize each run's steps, mean loss and best accuracy. The input table or stream must be deduplicated."""
    return (
        unique_steps_df.groupBy("run_id")
        .agg(
            F.expr("count(*) AS n_steps"),
            F.expr("max(step) AS last_step"),
            F.expr("avg(loss) AS mean_loss"),
            F.expr(
                f"min(if({_IS_EVALUATION}, struct(-accuracy, step, accuracy), NULL)) AS best"
            ),
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.accuracy AS best_accuracy",
            "best.step AS best_step",
        )
    )
