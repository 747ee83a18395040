"""Job reporting. Metrics are logged and saved as JSON next to a job's outputs; row-level details go to tables."""

import json
import logging
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicmill.storage import replace_file, write_table

logger = logging.getLogger("topicmill")

REPORT_FILE = "_report.json"


def log_metrics(title: str, **metrics: object) -> None:
    """Log named metrics at INFO level."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", title, json.dumps(metrics, ensure_ascii=False))


def save_report(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Log the metrics and overwrite the report file in ``folder``. Spark readers ignore this file."""
    log_metrics(folder, **metrics)
    replace_file(
        spark,
        posixpath.join(folder, REPORT_FILE),
        json.dumps(metrics, ensure_ascii=False, indent=2).encode(),
    )


def save_report_table(rows: DataFrame, folder: str | None, table_name: str) -> None:
    """Overwrite the named table under ``folder`` and log its path. No-op if ``folder`` is ``None``."""
    if folder is not None:
        write_table(rows, posixpath.join(folder, table_name))
        log_metrics(table_name, table=posixpath.join(folder, table_name))


def observe_counts(
    rows: DataFrame, /, **conditions: str
) -> tuple[DataFrame, Observation]:
    """Count the rows matching each SQL condition during the next action, avoiding an extra scan."""
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return rows.observe(observation, *count_exprs), observation
