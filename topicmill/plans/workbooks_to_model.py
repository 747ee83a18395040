"""From raw review workbooks to a trained and tested classifier, in stages that a restart skips."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame

from topicmill import storage
from topicmill.operators import labels, reviews
from topicmill.operators.encoder import AnyEncoder
from topicmill.plans.evaluation import write_bad_cases
from topicmill.plans.preparation import SplitSettings, filter_eligible_rows
from topicmill.plans.reporting import log_metrics
from topicmill.plans.training import train_classifier
from topicmill.plans.training_run import TrainSettings
from topicmill.session import run_concurrently
from topicmill.sources import workbooks

_IDS = ("workbook_id", "sheet_row")
_CORPUS_SCHEMA = (
    "workbook_id bigint, sheet_row bigint, gid bigint, label string, text string"
)
_PREDICTION_SCHEMA = f"{_CORPUS_SCHEMA}, split string, predicted string, prob double"


def train_from_workbooks(
    files: DataFrame,
    encoder: AnyEncoder,
    folder: str,
    settings: TrainSettings = TrainSettings(),
    splitting: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Curate, train and test; return every used sheet row with its ``split`` and prediction.

    The work folder gets ``rejected`` workbooks, the ``corpus``, its label ``dictionary``, the
    ``model`` folder, ``predictions`` and the test split's ``bad_cases`` with its accuracy. A stage
    is marked in ``finished`` once all its outputs are written, so give each set of inputs its own folder.
    """
    spark = files.sparkSession

    def path(*names: str) -> str:
        return posixpath.join(folder, *names)

    def run_stage(stage: Callable[[], object]) -> None:
        marker = path("finished", stage.__name__)
        if storage.exists(spark, marker):
            log_metrics("skipping a finished stage", stage=stage.__name__)
        else:
            stage()
            storage.create_file(spark, marker, b"")

    def curate() -> None:
        scan = storage.materialize(workbooks.scan_reviews(files))
        resolved = reviews.to_corpus(
            reviews.resolve_labels(workbooks.get_sheet_rows(scan)), *_IDS
        )
        run_concurrently(
            spark,
            lambda: storage.write_table(resolved, path("corpus")),
            lambda: storage.write_table(
                workbooks.get_rejected_workbooks(scan), path("rejected")
            ),
        )

    run_stage(curate)
    corpus = spark.read.schema(_CORPUS_SCHEMA).parquet(path("corpus"))

    def index_labels() -> None:
        counts = labels.count_labels(filter_eligible_rows(corpus, splitting))
        storage.write_table(labels.build_dictionary(counts), path("dictionary"))

    def train() -> None:
        scored = train_classifier(
            corpus, _IDS, encoder, path("model"), settings, splitting
        ).predictions
        storage.write_table(
            scored.select(*corpus.columns, "split", "predicted", "prob"),
            path("predictions"),
        )

    run_concurrently(spark, lambda: run_stage(index_labels), lambda: run_stage(train))
    predictions = spark.read.schema(_PREDICTION_SCHEMA).parquet(path("predictions"))

    def evaluate() -> None:
        write_bad_cases(predictions.filter("split = 'test'"), folder)

    run_stage(evaluate)
    return predictions
