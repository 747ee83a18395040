"""MLlib model and estimator for the linear classification head, and builders for end-to-end classifier pipelines."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Self

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.kernels.objective import HEAD
from topicmill.ml.features import OnnxEncoder, TextEncoder, WordTokenizer
from topicmill.ml.persistence import StoredStage
from topicmill.model import Model
from topicmill.operators import descent
from topicmill.operators.batching import BATCH_SIZE
from topicmill.operators.columns import with_derived_columns
from topicmill.operators.encoder import AnyEncoder, Encoder
from topicmill.operators.ranking import random_order, order_by_id
from topicmill.operators.sampling import SEED
from topicmill.operators.scoring import best_label, label_name
from topicmill.operators.training_set import AVERAGE_EVERY, TrainingSet
from topicmill.sources.checkpoints import Checkpoint, CheckpointFolder
from topicmill.sources.model_files import OnnxModel
from topicmill.storage import materialize

_HEAD_FILE = "head.pt"


class _HeadColumnParams(HasFeaturesCol, HasPredictionCol, HasProbabilityCol):
    confidenceCol = Param(
        Params._dummy(),
        "confidenceCol",
        "the prediction's probability",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            predictionCol="predicted", confidenceCol="prob", probabilityCol="probs"
        )


class TopicHead(ml.Model, _HeadColumnParams, StoredStage):
    """Adds the predicted label, its probability, and all class probabilities in label order.

    Ties resolve to the first label, and null features produce null outputs. Set an output column's name to an
    empty string to omit it. Output columns overwrite existing columns with the same name.
    """

    def __init__(self, model: Model, **params: object):
        super().__init__()
        self.model = replace(
            model,
            **{
                field: {HEAD: getattr(model, field)[HEAD]}
                for field in ("weights", "m", "v")
            },
        )
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_output_columns(prediction: Column) -> dict[str, Column]:
            names = (
                self.getPredictionCol(),
                self.getOrDefault(self.confidenceCol),
                self.getProbabilityCol(),
            )
            values = (
                label_name(self.model.labels, prediction["predicted_id"]),
                prediction["prob"],
                prediction["probs"],
            )
            return {name: value for name, value in zip(names, values) if name}

        prediction = best_label(
            self.model,
            F.col(self.getFeaturesCol()),
            all_probs=bool(self.getProbabilityCol()),
        )
        return with_derived_columns(dataset, prediction, build_output_columns)

    def save_data(self, spark: SparkSession, folder: str) -> None:
        """Save the head as a checkpoint, including its labels and optimizer state."""
        CheckpointFolder(spark, folder).save(Checkpoint(_HEAD_FILE, self.model))

    @classmethod
    def load_data(cls, spark: SparkSession, folder: str) -> Self:
        """Load the stage from a saved head checkpoint."""
        return cls(CheckpointFolder(spark, folder).load(_HEAD_FILE).model)


class HeadTrainer(
    ml.Estimator,
    _HeadColumnParams,
    HasLabelCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains a zero-initialized ``TopicHead`` with one Adam update per batch.

    Rows with a null label or features are dropped, and ``ValueError`` is raised if none remain. The result does
    not depend on the input's partitioning or physical row order.
    """

    idCols = Param(
        Params._dummy(),
        "idCols",
        "integer columns that identify a row",
        TypeConverters.toListString,
    )
    shuffle = Param(
        Params._dummy(),
        "shuffle",
        "take the rows at random, not by id",
        TypeConverters.toBoolean,
    )
    seed = Param(Params._dummy(), "seed", "seed of the shuffle", TypeConverters.toInt)
    batchSize = Param(
        Params._dummy(), "batchSize", "rows per update", TypeConverters.toInt
    )
    batchesPerEpoch = Param(
        Params._dummy(),
        "batchesPerEpoch",
        "if above 0, sizes the batches",
        TypeConverters.toInt,
    )
    epochs = Param(
        Params._dummy(), "epochs", "passes over the rows", TypeConverters.toInt
    )
    rate = Param(Params._dummy(), "rate", "learning rate", TypeConverters.toFloat)
    classWeighted = Param(
        Params._dummy(),
        "classWeighted",
        "let all labels count alike",
        TypeConverters.toBoolean,
    )
    replicas = Param(
        Params._dummy(),
        "replicas",
        "if above 0, tasks that each train a copy",
        TypeConverters.toInt,
    )
    averageEvery = Param(
        Params._dummy(),
        "averageEvery",
        "steps between averagings of copies",
        TypeConverters.toInt,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(replicas=0, averageEvery=AVERAGE_EVERY)
        self._setDefault(
            idCols=["row_no"],
            shuffle=True,
            seed=SEED,
            batchSize=BATCH_SIZE,
            batchesPerEpoch=0,
        )
        self._setDefault(
            epochs=descent.EPOCHS, rate=descent.LEARNING_RATE, classWeighted=False
        )._set(**params)

    def _fit(self, dataset: DataFrame) -> TopicHead:
        get_param = self.getOrDefault
        id_cols = [f"id{index}" for index, _ in enumerate(get_param(self.idCols))]
        selected_df = dataset.select(
            *get_param(self.idCols),
            F.col(self.getLabelCol()).cast("string"),
            self.getFeaturesCol(),
        )
        renamed_df = selected_df.toDF(*id_cols, "label", "inputs").withColumn(
            "split", F.lit("train")
        )
        examples_df = materialize(renamed_df).dropna(subset=["label", "inputs"])
        if (first_row := examples_df.first()) is None:
            raise ValueError("there are no rows with a label and features to train on")
        order = (
            random_order(id_cols, get_param(self.seed), "shuffle")
            if get_param(self.shuffle)
            else order_by_id(*id_cols)
        )
        update_rule = descent.UpdateRule(
            get_param(self.rate), get_param(self.classWeighted)
        )
        with TrainingSet(
            examples_df,
            order,
            batch_size=get_param(self.batchSize),
            batches_per_epoch=get_param(self.batchesPerEpoch) or None,
            replicas=get_param(self.replicas) or None,
            average_every=get_param(self.averageEvery),
        ) as training_set:
            (model,) = descent.sweep_hyperparameters(
                training_set,
                Model.zeros(training_set.labels, len(first_row.inputs)),
                [update_rule],
                get_param(self.epochs),
            )
        return self._copyValues(TopicHead(model))


def build_encoder_stages(
    encoder: AnyEncoder, text: str = "text"
) -> Sequence[ml.Transformer]:
    """Build the stages that derive ``token_ids`` and ``features`` from a text column."""
    tokenizer = WordTokenizer(
        encoder.tokenizer, inputCol=text, outputCol="token_ids", asIds=True
    )
    if isinstance(encoder, Encoder):
        return tokenizer, TextEncoder(encoder.network)
    if not isinstance(encoder.load_model, OnnxModel):
        raise ValueError(
            "a supplied encoder can be a stage only if it was loaded from ONNX files"
        )
    sequence_format = encoder.tokenizer.frame(encoder.max_length)
    return tokenizer, OnnxEncoder(
        encoder.load_model, sequence_format, batchSize=encoder.batch_size
    )


def build_classifier_pipeline(
    encoder: AnyEncoder, model: Model, text: str = "text"
) -> ml.PipelineModel:
    """Bundle a checkpoint with its encoder and tokenizer, so that ``PipelineModel.load`` needs no other files."""
    return ml.PipelineModel(
        [*build_encoder_stages(encoder.for_model(model), text), TopicHead(model)]
    )
