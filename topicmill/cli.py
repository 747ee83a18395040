"""Command-line interface for the Spark jobs: ``python -m topicmill <command> --help``."""

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.framing import MAX_LENGTH
from topicmill.ml.token_classifier import FitSettings, TokenClassifier
from topicmill.model import Model
from topicmill.operators.batching import BATCH_SIZE
from topicmill.operators.encoder import AnyEncoder, pool_states
from topicmill.operators.ranking import order_by_id
from topicmill.operators.tokenizer import Tokenizer
from topicmill.plans import (
    cross_validation,
    curation,
    evaluation,
    prediction,
    preparation,
    review_queue,
    training,
    workbooks_to_model,
)
from topicmill.plans.preparation import SplitSettings
from topicmill.plans.reporting import logger
from topicmill.plans.training_run import TrainSettings
from topicmill.session import session_builder
from topicmill.sources import corpus_files, pretrained, workbooks
from topicmill.sources.checkpoints import load_model
from topicmill.sources.tables import SCHEMAS
from topicmill.storage import write_table
from topicmill.streaming import corpus as corpus_streams
from topicmill.streaming import monitor, predictions
from topicmill.streaming.core import read_file_stream, await_queries

Args = argparse.Namespace
Options = dict[str, dict]

_LOWERCASE_OPTIONS: Options = {
    "--lowercase": {
        "action": argparse.BooleanOptionalAction,
        "help": "override the tokenizer's saved setting",
    }
}
_TOKENIZER_OPTIONS: Options = {
    "--encoder": {
        "required": True,
        "help": "folder with the tables vocabulary, segment_words and encoder_weights",
    },
    **_LOWERCASE_OPTIONS,
    "--max-length": {
        "type": int,
        "default": MAX_LENGTH,
        "help": "tokens per text, start and end included",
    },
}
_ENCODER_OPTIONS: Options = _TOKENIZER_OPTIONS | {
    "--onnx": {"help": "a model's file or folder, to use instead of encoder_weights"}
}
_BATCH_OPTIONS: Options = {
    "--batch-size": {"type": int, "default": BATCH_SIZE, "help": "rows per batch"}
}
_SPLIT_OPTIONS: Options = {
    "--labels": {"nargs": "+", "help": "use only these labels"},
    "--min-label-count": {
        "type": int,
        "default": 0,
        "help": "drop labels with fewer rows",
    },
    "--class-cap": {"type": int, "help": "keep only each label's first so many rows"},
    "--test-share": {
        "type": float,
        "default": SplitSettings.test_share,
        "help": "share of each label to hold out",
    },
    "--share-after-cap": {
        "action": "store_true",
        "help": "take that share of the capped size",
    },
    "--seed": {
        "type": int,
        "default": SplitSettings.seed,
        "help": "seed of the split and the shuffle",
    },
    "--in-order": {
        "action": "store_true",
        "help": "hold out rows at even steps, and do not shuffle",
    },
}
_UPDATE_OPTIONS: Options = {
    "--model-name": {
        "default": TrainSettings.model_name,
        "help": "how checkpoint names begin",
    },
    "--epochs": {
        "type": int,
        "default": TrainSettings.epochs,
        "help": "passes over the training rows",
    },
    "--rate": {"type": float, "default": TrainSettings.rate, "help": "learning rate"},
}
_CLASS_WEIGHT_OPTIONS: Options = {
    "--class-weighted": {
        "action": "store_true",
        "help": "let small labels count as much as large",
    }
}
_SCHEDULE_OPTIONS: Options = {
    "--batches-per-epoch": {
        "type": int,
        "help": "size the batches by the data instead; use it on a large corpus",
    },
    "--evaluate-every": {
        "type": int,
        "default": TrainSettings.evaluate_every,
        "help": "steps; 0 for only at the end",
    },
    "--evaluate-each-epoch": {
        "action": "store_true",
        "help": "also evaluate after each epoch's last update",
    },
    "--workers": {
        "type": int,
        "help": "tasks of a barrier stage that share each batch; for very large models",
    },
    "--replicas": {
        "type": int,
        "help": "tasks that each train a copy on batches of their own; copies are averaged",
    },
    "--average-every": {
        "type": int,
        "default": TrainSettings.average_every,
        "help": "steps between two averagings",
    },
    "--loss-window": {
        "type": int,
        "default": TrainSettings.loss_window,
        "help": "batches per reported mean loss",
    },
}
_TRAIN_OPTIONS: Options = (
    _UPDATE_OPTIONS | _CLASS_WEIGHT_OPTIONS | _BATCH_OPTIONS | _SCHEDULE_OPTIONS
)
_GRADIENT_DESCENT_OPTIONS: Options = {
    flag: _TRAIN_OPTIONS[flag]
    for flag in (
        "--epochs",
        "--rate",
        "--class-weighted",
        "--batch-size",
        "--batches-per-epoch",
    )
}
_FIT_OPTIONS: Options = {
    "--penalty": {
        "type": float,
        "default": FitSettings.penalty,
        "help": "strength of the L2 penalty",
    },
    "--tolerance": {
        "type": float,
        "default": FitSettings.tolerance,
        "help": "stop once the loss improves by less",
    },
    "--max-iterations": {
        "type": int,
        "default": FitSettings.max_iterations,
        "help": "stop here at the latest",
    },
    "--features": {
        "type": int,
        "help": "hash buckets for the tokens; by default sized by the vocabulary",
    },
}
_RESUME_OPTIONS: Options = {"--train-from": {"help": "a checkpoint to continue from"}}
_FINE_TUNE_OPTIONS: Options = {
    "--fine-tune": {"action": "store_true", "help": "train the encoder's weights too"}
}
_CSV_OPTIONS: Options = {
    "--columns": {
        "nargs": 3,
        "metavar": ("ID", "LABEL", "TEXT"),
        "help": "find the columns of CSV files by these names in each header, instead of by position",
    }
}
_TEXT_OPTIONS: Options = {
    "--text-column": {"default": "text", "help": "the column that holds the text"}
}
_STREAM_OPTIONS: Options = {
    "--interval": {"help": "such as '1 minute'; without it the job catches up and ends"}
}

_POSITIONAL_HELP = {
    "workbooks": "folder of .xlsx files",
    "file": "one corpus CSV file",
    "files": "folder of corpus CSV files",
    "corpus": "corpus CSV files, or a Parquet table with row_no, label and text",
    "states": "Parquet table with example_id, split, label and the encoder's states",
    "reviews": "Parquet table of reviews",
    "articles": "folder of the article table",
    "table": "corpus CSV files, or a Parquet table with a text column",
    "texts": "Parquet table with row_no and text",
    "incoming": "Parquet table with line_id, sent_at and text",
    "arrivals": "folder in which Parquet files arrive",
    "lines": "folder in which Parquet or plain text files arrive",
    "tokenizer": "folder with a vocabulary and, if any, added tokens and settings",
    "checkpoint": "a checkpoint file, a table of heads or a folder with the tuned tables; the newest model is used",
    "models": "model folder",
    "name": "a function of topicmill.queries, such as labels.label_dictionary",
    "tables": "folder of the project's Parquet tables",
    "output": "output folder",
}
_COMMANDS: list[tuple[Callable[[SparkSession, Args], None], Options]] = []


def _register_command(positionals: str, *option_groups: Options):
    """Register a function as a subcommand with the given positional arguments and option groups."""

    def register(handler: Callable[[SparkSession, Args], None]):
        arguments = {
            name: {"help": _POSITIONAL_HELP[name]} for name in positionals.split()
        }
        _COMMANDS.append(
            (
                handler,
                arguments
                | {
                    flag: option
                    for group in option_groups
                    for flag, option in group.items()
                },
            )
        )
        return handler

    return register


def _settings_from_args(settings_cls: type, args: Args):
    return settings_cls(
        **{
            field.name: getattr(args, field.name)
            for field in fields(settings_cls)
            if field.name in args
        }
    )


def _tokenizer(spark: SparkSession, args: Args) -> Tokenizer:
    return pretrained.load_tokenizer(spark, args.encoder, args.lowercase)


def _load_encoder(
    spark: SparkSession, args: Args, model: Model | None = None
) -> AnyEncoder:
    if args.onnx:
        return pretrained.load_onnx_encoder(
            spark, args.onnx, _tokenizer(spark, args), args.max_length
        )
    if model is None:
        return pretrained.load_encoder(
            spark, args.encoder, args.lowercase, args.max_length
        )
    return pretrained.load_encoder_for(
        spark, args.encoder, model, args.lowercase, args.max_length
    )


def _load_classifier(spark: SparkSession, args: Args) -> tuple[AnyEncoder, Model]:
    model = load_model(spark, args.checkpoint)
    return _load_encoder(spark, args, model), model


def _load_corpus(
    spark: SparkSession, path: str, output_dir: str, columns: list[str] | None
) -> tuple[DataFrame, Sequence[str]]:
    """Return a corpus and its key columns. Malformed CSV records are quarantined under ``output_dir``."""
    if not corpus_files.holds_csv(spark, path):
        return spark.read.parquet(path), ["row_no"]
    records_df = corpus_files.read_folder(spark, path, columns)
    curation.quarantine_malformed(records_df, output_dir)
    return corpus_files.well_formed(records_df), corpus_files.RECORD_IDS


@_register_command(
    "workbooks output",
    {
        "--sheet": {
            "default": workbooks.REVIEW_SHEET,
            "help": "name of the review sheet",
        }
    },
)
def curate(spark: SparkSession, args: Args) -> None:
    """Convert review workbooks into a reviewed CSV and a corpus CSV."""
    curation.curate_workbooks(
        workbooks.read_workbooks(spark, args.workbooks), args.output, args.sheet
    )


@_register_command("workbooks output")
def export_labels(spark: SparkSession, args: Args) -> None:
    """Write each workbook's label catalogue as a text file."""
    curation.export_label_lists(
        workbooks.read_workbooks(spark, args.workbooks), args.output
    )


@_register_command(
    "reviews articles",
    {
        "--quarantine": {"required": True, "help": "folder for incomplete reviews"},
        "--start-from": {
            "help": "Parquet corpus that fills the table if it does not exist yet"
        },
    },
)
def merge_reviews(spark: SparkSession, args: Args) -> None:
    """Upsert reviews into a corpus table keyed by article."""
    table = curation.article_table(spark, args.articles)
    if args.start_from and not table.exists():
        curation.store_articles(
            spark.read.schema(SCHEMAS["headlines"]).parquet(args.start_from), table
        )
    curation.merge_reviews(
        spark.read.schema(SCHEMAS["review_rows"]).parquet(args.reviews),
        table,
        args.quarantine,
    )


@_register_command("files output", _CSV_OPTIONS, _SPLIT_OPTIONS, _BATCH_OPTIONS)
def prepare(spark: SparkSession, args: Args) -> None:
    """Build a label dictionary and shuffled train and test batches from corpus CSV files."""
    records_df = corpus_files.read_folder(spark, args.files, args.columns)
    preparation.prepare_training_set(
        records_df,
        args.output,
        _settings_from_args(SplitSettings, args),
        args.batch_size,
    )


@_register_command(
    "corpus models",
    _CSV_OPTIONS,
    _ENCODER_OPTIONS,
    _SPLIT_OPTIONS,
    _TRAIN_OPTIONS,
    _RESUME_OPTIONS,
    _FINE_TUNE_OPTIONS,
)
def train(spark: SparkSession, args: Args) -> None:
    """Train a classifier on a corpus, keeping the best checkpoints. Rerun the command to resume an interrupted run."""
    initial_model = (
        load_model(spark, args.train_from).require_step() if args.train_from else None
    )
    encoder = _load_encoder(spark, args, initial_model)
    training.train_classifier(
        *_load_corpus(spark, args.corpus, args.models, args.columns),
        encoder,
        args.models,
        _settings_from_args(TrainSettings, args),
        _settings_from_args(SplitSettings, args),
        fine_tune=args.fine_tune,
        start=initial_model,
    )


@_register_command(
    "file models", _CSV_OPTIONS, _ENCODER_OPTIONS, _SPLIT_OPTIONS, _TRAIN_OPTIONS
)
def train_on_file(spark: SparkSession, args: Args) -> None:
    """Train a head from scratch on one large CSV file. Rerun the command to resume an interrupted run."""
    train_settings = _settings_from_args(TrainSettings, args)
    split_settings = _settings_from_args(SplitSettings, args)
    training.train_on_file(
        spark,
        args.file,
        _load_encoder(spark, args),
        args.models,
        train_settings,
        split_settings,
        args.columns,
    )


@_register_command(
    "states models",
    _TRAIN_OPTIONS,
    _RESUME_OPTIONS,
    {"--width": {"type": int, "required": True, "help": "numbers per vector"}},
)
def train_head(spark: SparkSession, args: Args) -> None:
    """Train a linear head on stored encoder output, from scratch or from a checkpoint."""
    examples_df = pool_states(
        spark.read.schema(SCHEMAS["hidden_states"]).parquet(args.states), args.width
    )
    order = order_by_id("example_id")
    train_settings = _settings_from_args(TrainSettings, args)
    if args.train_from:
        initial_model = load_model(spark, args.train_from).require_width(args.width)
        training.resume_head(
            examples_df, order, initial_model, args.models, train_settings
        )
    else:
        training.train_head(examples_df, order, args.width, args.models, train_settings)


@_register_command(
    "corpus models",
    _CSV_OPTIONS,
    _TOKENIZER_OPTIONS,
    _SPLIT_OPTIONS,
    _CLASS_WEIGHT_OPTIONS,
    _FIT_OPTIONS,
)
def train_on_tokens(spark: SparkSession, args: Args) -> None:
    """Fit a classifier on tokens alone, without an encoder."""
    training.fit_token_classifier(
        *_load_corpus(spark, args.corpus, args.models, args.columns),
        _tokenizer(spark, args),
        args.models,
        _settings_from_args(SplitSettings, args),
        args.class_weighted,
        args.max_length,
        _settings_from_args(FitSettings, args),
    )


@_register_command("reviews checkpoint models", _ENCODER_OPTIONS, _UPDATE_OPTIONS)
def train_on_reviews(spark: SparkSession, args: Args) -> None:
    """Continue training a saved head on newly reviewed headlines."""
    reviews_df = spark.read.schema(SCHEMAS["review_rows"]).parquet(args.reviews)
    training.train_on_reviews(
        reviews_df,
        *_load_classifier(spark, args),
        args.models,
        _settings_from_args(TrainSettings, args),
    )


@_register_command("workbooks output", _ENCODER_OPTIONS, _SPLIT_OPTIONS, _TRAIN_OPTIONS)
def train_on_workbooks(spark: SparkSession, args: Args) -> None:
    """Train and evaluate a classifier from review workbooks. A restart skips completed stages."""
    train_settings = _settings_from_args(TrainSettings, args)
    split_settings = _settings_from_args(SplitSettings, args)
    workbooks_df = workbooks.read_workbooks(spark, args.workbooks)
    workbooks_to_model.train_from_workbooks(
        workbooks_df,
        _load_encoder(spark, args),
        args.output,
        train_settings,
        split_settings,
    )


@_register_command(
    "corpus checkpoint output",
    _CSV_OPTIONS,
    _ENCODER_OPTIONS,
    _SPLIT_OPTIONS,
    _BATCH_OPTIONS,
)
def test(spark: SparkSession, args: Args) -> None:
    """Report a model's accuracy on the held-out split, and write the misclassified headlines."""
    corpus_and_keys = _load_corpus(spark, args.corpus, args.output, args.columns)
    split_settings = _settings_from_args(SplitSettings, args)
    evaluation.evaluate_checkpoint(
        *corpus_and_keys,
        *_load_classifier(spark, args),
        args.output,
        split_settings,
        args.batch_size,
    )


@_register_command(
    "corpus output",
    _CSV_OPTIONS,
    _ENCODER_OPTIONS,
    _GRADIENT_DESCENT_OPTIONS,
    {
        "--folds": {
            "type": int,
            "default": cross_validation.FOLDS,
            "help": "parts into which each label is dealt",
        }
    },
)
def cross_validate(spark: SparkSession, args: Args) -> None:
    """Compute an out-of-fold prediction for every row, and write suspected label errors for review."""
    corpus_and_keys = _load_corpus(spark, args.corpus, args.output, args.columns)
    train_settings = _settings_from_args(TrainSettings, args)
    cross_validation.cross_validate(
        *corpus_and_keys,
        _load_encoder(spark, args),
        args.output,
        args.folds,
        train_settings,
    )


@_register_command(
    "incoming checkpoint output",
    _ENCODER_OPTIONS,
    {
        "--lines-per-book": {
            "type": int,
            "default": review_queue.LINES_PER_WORKBOOK,
            "help": "rows of each review sheet",
        }
    },
)
def send_to_review(spark: SparkSession, args: Args) -> None:
    """Classify incoming lines and write them as daily review workbooks, lowest confidence first."""
    lines_df = spark.read.schema(SCHEMAS["incoming_lines"]).parquet(args.incoming)
    review_queue.send_to_review(
        lines_df, *_load_classifier(spark, args), args.output, args.lines_per_book
    )


@_register_command(
    "table tokenizer output", _CSV_OPTIONS, _TEXT_OPTIONS, _LOWERCASE_OPTIONS
)
def tokenize(spark: SparkSession, args: Args) -> None:
    """Store the tokens and token ids of every text in a table."""
    df, _ = _load_corpus(spark, args.table, args.output, args.columns)
    tokenizer = pretrained.load_tokenizer(spark, args.tokenizer, args.lowercase)
    preparation.store_tokens(df, args.text_column, tokenizer, args.output)


@_register_command("table tokenizer output", _CSV_OPTIONS, _TEXT_OPTIONS)
def tokenize_spaced(spark: SparkSession, args: Args) -> None:
    """Store the words and token ids of space-delimited or mixed-script texts. Requires only a vocabulary."""
    df, _ = _load_corpus(spark, args.table, args.output, args.columns)
    vocabulary = pretrained.load_vocabulary(spark, args.tokenizer)
    preparation.store_spaced_tokens(df, args.text_column, vocabulary, args.output)


@_register_command(
    "tokenizer output",
    _LOWERCASE_OPTIONS,
    {"--add": {"nargs": "+", "default": [], "help": "tokens to keep whole"}},
)
def save_tokenizer(spark: SparkSession, args: Args) -> None:
    """Save a copy of a tokenizer with added tokens or a different lowercase setting."""
    tokenizer = pretrained.load_tokenizer(spark, args.tokenizer, args.lowercase)
    pretrained.save_tokenizer(tokenizer.with_added_tokens(args.add), args.output)


@_register_command("table output", _CSV_OPTIONS, _ENCODER_OPTIONS, _TEXT_OPTIONS)
def embed(spark: SparkSession, args: Args) -> None:
    """Store the feature vector of every text in a table."""
    df, _ = _load_corpus(spark, args.table, args.output, args.columns)
    prediction.store_features(
        df, args.text_column, _load_encoder(spark, args), args.output
    )


@_register_command(
    "table checkpoint output", _CSV_OPTIONS, _ENCODER_OPTIONS, _TEXT_OPTIONS
)
def predict(spark: SparkSession, args: Args) -> None:
    """Classify every text in a table."""
    df, _ = _load_corpus(spark, args.table, args.output, args.columns)
    prediction.store_predictions(
        df, args.text_column, *_load_classifier(spark, args), args.output
    )


@_register_command("checkpoint output", _ENCODER_OPTIONS, _TEXT_OPTIONS)
def export_pipeline(spark: SparkSession, args: Args) -> None:
    """Save a checkpoint with its encoder and tokenizer as an MLlib PipelineModel, in a new folder."""
    prediction.export_pipeline(
        *_load_classifier(spark, args), args.output, args.text_column
    )


@_register_command("table models output", _CSV_OPTIONS, _TEXT_OPTIONS)
def predict_on_tokens(spark: SparkSession, args: Args) -> None:
    """Classify every text in a table with a model from train-on-tokens."""
    df, _ = _load_corpus(spark, args.table, args.output, args.columns)
    prediction.store_token_predictions(
        df, args.text_column, TokenClassifier.load(spark, args.models), args.output
    )


@_register_command(
    "texts checkpoint output",
    _ENCODER_OPTIONS,
    {
        "--checkpoint-id": {
            "type": int,
            "required": True,
            "help": "number that marks the rows scored with it",
        }
    },
)
def rescore(spark: SparkSession, args: Args) -> None:
    """Update a table's stored predictions using the given checkpoint."""
    table = prediction.prediction_table(spark, args.output)
    prediction.rescore(
        spark.read.parquet(args.texts),
        table,
        *_load_classifier(spark, args),
        args.checkpoint_id,
    )


@_register_command("name tables output")
def query(spark: SparkSession, args: Args) -> None:
    """Run a built-in query and write the result to a table named after it."""
    module_name, query_name = args.name.split(".")
    result_df = getattr(import_module(f"topicmill.queries.{module_name}"), query_name)(
        spark, args.tables
    )
    write_table(result_df, posixpath.join(args.output, query_name)).show()


@_register_command(
    "lines checkpoint output",
    _ENCODER_OPTIONS,
    _STREAM_OPTIONS,
    {
        "--format": {
            "choices": ["parquet", "text"],
            "default": "parquet",
            "help": "what kind of files arrive",
        }
    },
)
def stream_predict(spark: SparkSession, args: Args) -> None:
    """Classify lines as they arrive."""
    if args.format == "text":
        lines_df = predictions.read_text_line_stream(spark, args.lines)
    else:
        lines_df = read_file_stream(spark, args.lines, SCHEMAS["incoming_lines"])
    await_queries(
        predictions.start_predictions(
            lines_df, *_load_classifier(spark, args), args.output, args.interval
        )
    )


@_register_command("arrivals checkpoint output", _ENCODER_OPTIONS, _STREAM_OPTIONS)
def stream_topics(spark: SparkSession, args: Args) -> None:
    """Maintain hourly topic counts for a stream of incoming lines."""
    lines_df = read_file_stream(spark, args.arrivals, SCHEMAS["incoming_lines"])
    await_queries(
        predictions.start_topic_counts(
            lines_df, *_load_classifier(spark, args), args.output, args.interval
        )
    )


@_register_command("arrivals output", _STREAM_OPTIONS)
def stream_reviews(spark: SparkSession, args: Args) -> None:
    """Upsert reviews into a corpus table as they arrive."""
    reviews_df = read_file_stream(spark, args.arrivals, SCHEMAS["review_rows"])
    await_queries(
        *corpus_streams.start_review_upsert(reviews_df, args.output, args.interval)
    )


@_register_command("workbooks output", _STREAM_OPTIONS)
def stream_workbooks(spark: SparkSession, args: Args) -> None:
    """Ingest each workbook that arrives in a folder into a corpus, exactly once."""
    await_queries(
        *corpus_streams.start_folder_ingest(
            spark, args.workbooks, args.output, args.interval
        )
    )


@_register_command("arrivals output", _STREAM_OPTIONS)
def stream_runs(spark: SparkSession, args: Args) -> None:
    """Monitor training runs by streaming their logs, such as the log folder in a model folder."""
    steps_df = read_file_stream(spark, args.arrivals, SCHEMAS["train_steps"])
    await_queries(monitor.start_monitor(steps_df, args.output, args.interval))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="topicmill", description="Jobs for topic-labelled text on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name, options in arguments.items():
            subparser.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)
