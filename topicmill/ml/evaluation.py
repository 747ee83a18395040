"""An MLlib evaluator for string labels, for model selection with ``pyspark.ml.tuning``."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.metrics import per_label_metrics

_METRICS = {
    "accuracy": "sum(hits) / sum(n_target)",
    "meanRecall": "avg(recall)",
    "meanF1": "avg(f1)",
}


class TopicEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Computes ``accuracy``, ``meanRecall`` or ``meanF1`` in a single pass, as a score from 0 to 1.

    The means are macro averages over the classes present in the label column. Rows with a null label are ignored,
    and a null prediction counts as incorrect. Raises ``ValueError`` if no row has a label.
    """

    metricName = Param(
        Params._dummy(),
        "metricName",
        f"one of {', '.join(_METRICS)}",
        TypeConverters.toString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(predictionCol="predicted", metricName="accuracy")._set(
            **params
        )

    def _evaluate(self, dataset: DataFrame) -> float:
        if (metric := self.getOrDefault(self.metricName)) not in _METRICS:
            raise ValueError(
                f"the metric must be one of {', '.join(_METRICS)}, not {metric}"
            )
        predictions_df = dataset.select(
            F.col(self.getLabelCol()).cast("string"),
            F.col(self.getPredictionCol()).cast("string"),
        )
        metrics_df = per_label_metrics(
            predictions_df.toDF("label", "predicted").filter("label IS NOT NULL")
        )
        if (
            score := metrics_df.filter("n_target > 0")
            .selectExpr(_METRICS[metric])
            .first()[0]
        ) is None:
            raise ValueError("there are no rows with a label to evaluate")
        return score
