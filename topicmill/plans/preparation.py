"""Prepare a corpus for training: label encoding, train/test splitting and batching."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.framing import MAX_LENGTH
from topicmill.operators import labels, sampling
from topicmill.operators.batching import BATCH_SIZE, assign_batches, group_into_batches
from topicmill.operators.ranking import SortOrder, random_order, order_by_id
from topicmill.operators.spaced_tokenizer import SpacedTokenizer
from topicmill.operators.summaries import join_summary, settle
from topicmill.operators.tokenizer import Tokenizer
from topicmill.plans.curation import quarantine_malformed
from topicmill.plans.reporting import observe_counts, save_report_table, save_report
from topicmill.session import run_concurrently
from topicmill.sources.corpus_files import RECORD_IDS, well_formed
from topicmill.storage import materialize, write_table


@dataclass(frozen=True)
class SplitSettings:
    """Settings for filtering a corpus and splitting it into train and test sets.

    Training and evaluation get the same split when given the same settings. ``in_order`` disables random sampling
    and shuffling: test rows are evenly spaced among each label's retained rows, and row order is preserved.
    """

    labels: tuple[str, ...] | None = None
    min_label_count: int = 0
    class_cap: int | None = None
    test_share: float = sampling.TEST_FRACTION
    share_after_cap: bool = False
    seed: int = sampling.SEED
    in_order: bool = False

    def batch_order(self, ids: Sequence[str]) -> SortOrder:
        """Return the sort order for rows within each split."""
        return (
            order_by_id(*ids)
            if self.in_order
            else random_order(ids, self.seed, "shuffle")
        )

    def allowed(self, df: DataFrame) -> DataFrame:
        """Filter rows by the ``labels`` allowlist, if one is set."""
        return df if self.labels is None else labels.filter_by_labels(df, self.labels)


def _build_label_dictionary(
    label_counts: DataFrame, min_count: int, output: str | None
) -> DataFrame:
    if min_count > 1:
        label_counts = settle(label_counts)
        save_report_table(
            labels.find_rare_labels(label_counts, min_count), output, "dropped_labels"
        )
    return labels.build_dictionary(label_counts, min_count)


def drop_rare_labels(
    corpus: DataFrame, min_count: int = 0, output: str | None = None
) -> DataFrame:
    """Keep valid rows whose label has at least ``min_count`` valid rows, and add ``label_id`` and ``weight``.

    Dropped labels are written to the ``dropped_labels`` table under ``output``.
    """
    valid_df = labels.filter_valid_rows(corpus)
    return labels.encode_labels(
        valid_df,
        _build_label_dictionary(labels.count_labels(valid_df), min_count, output),
    )


def filter_eligible_rows(
    corpus: DataFrame, settings: SplitSettings, output: str | None = None
) -> DataFrame:
    """Keep valid rows whose label is allowed and meets the minimum count. See ``drop_rare_labels`` for ``output``."""
    eligible_df = settings.allowed(labels.filter_valid_rows(corpus))
    if settings.min_label_count > 1:
        eligible_df = drop_rare_labels(
            eligible_df, settings.min_label_count, output
        ).select(corpus.columns)
    return eligible_df


def split_rows_and_keys(
    df: DataFrame,
    ids: Sequence[str],
    settings: SplitSettings,
    output: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``split_rows`` result and a projection of its ids, label and split that avoids scanning the text."""
    if settings.in_order:
        capped_df = (
            df
            if settings.class_cap is None
            else _apply_class_cap(df, ids, settings.class_cap, output)
        )
        split_df = materialize(
            sampling.systematic_split(
                capped_df.select(df.columns), ids, settings.test_share
            )
        )
    elif settings.class_cap is not None:
        split_df = capped_split(df, ids, settings, output).drop("class_size", "n_test")
    else:
        keys_df = materialize(df.select(*ids, "label"))
        with_split = sampling.build_stratified_splitter(
            keys_df, ids, settings.test_share, settings.seed
        )
        return with_split(df), with_split(keys_df)
    return split_df, split_df.select(*ids, "label", "split")


def split_rows(
    df: DataFrame,
    ids: Sequence[str],
    settings: SplitSettings,
    output: str | None = None,
) -> DataFrame:
    """Apply the class cap, if any, and add the ``split`` column. See ``capped_split`` for ``output``."""
    return split_rows_and_keys(df, ids, settings, output)[0]


def _apply_class_cap(
    df: DataFrame, ids: Sequence[str], cap: int, output: str | None
) -> DataFrame:
    capped_df = materialize(sampling.cap_classes(df, ids, cap))
    size_exprs = (
        "label",
        "class_size AS before_cap",
        f"least(class_size, {cap:d}) AS after_cap",
    )
    save_report_table(
        capped_df.filter("class_rank = 1").selectExpr(*size_exprs),
        output,
        "class_sizes",
    )
    return capped_df.drop("class_rank")


def capped_split(
    df: DataFrame,
    ids: Sequence[str],
    settings: SplitSettings,
    output: str | None = None,
) -> DataFrame:
    """Cap the number of rows per class and add ``class_size``, ``n_test`` and ``split``.

    Class sizes before and after capping are written to the ``class_sizes`` table under ``output``.
    """
    capped_df = _apply_class_cap(df, ids, settings.class_cap, output)
    cap = settings.class_cap
    return sampling.split_capped(
        capped_df,
        ids,
        cap,
        settings.test_share,
        settings.seed,
        settings.share_after_cap,
    )


def store_split(
    corpus: DataFrame, ids: Sequence[str], output: str, settings: SplitSettings
) -> DataFrame:
    """Write and return the ``sets`` table, partitioned by ``split`` into train and test."""
    split_df = split_rows(
        filter_eligible_rows(corpus, settings, output), ids, settings, output
    )
    return write_table(split_df, posixpath.join(output, "sets"), partition_by="split")


def _store_counts(label_counts: DataFrame, output: str, table_name: str) -> dict:
    save_report_table(label_counts, output, table_name)
    return (
        label_counts.selectExpr(
            "coalesce(sum(n_rows), 0) AS rows", "count(*) AS labels"
        )
        .first()
        .asDict()
    )


def prepare_training_set(
    records: DataFrame,
    output: str,
    settings: SplitSettings = SplitSettings(),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Convert stored corpus CSV records into train and test batches with label ids and class weights.

    Writes ``batches``, ``label_counts`` (before filtering), ``dictionary`` (after filtering), ``quarantine`` and a
    report under ``output``. Returns ``batches``, which has one row per record; ``batch_no`` and ``pos`` are null
    for rows in a split's trailing partial batch.
    """
    spark = records.sparkSession
    corpus = well_formed(records)
    valid_df = labels.filter_valid_rows(corpus)

    def index_labels() -> tuple[DataFrame, DataFrame]:
        counts_df = settle(labels.count_labels(valid_df))
        return counts_df, _build_label_dictionary(
            settings.allowed(counts_df), settings.min_label_count, output
        )

    # Each label is split independently, so splitting can run concurrently with rare-label detection.
    (label_counts, dictionary), split_df, *_ = run_concurrently(
        spark,
        index_labels,
        lambda: split_rows(settings.allowed(valid_df), RECORD_IDS, settings, output),
        lambda: quarantine_malformed(records, output),
        lambda: write_table(
            labels.find_invalid_rows(corpus),
            posixpath.join(output, "quarantine", "incomplete"),
        ),
    )
    encoded_df = labels.encode_labels(split_df, dictionary)
    batched_df, observation = observe_counts(
        assign_batches(
            encoded_df, ["split"], settings.batch_order(RECORD_IDS), batch_size
        ),
        rows="true",
        train_batches="split = 'train' AND pos = 0",
        test_batches="split = 'test' AND pos = 0",
    )
    batches, unfiltered_totals, filtered_totals = run_concurrently(
        spark,
        lambda: write_table(
            batched_df, posixpath.join(output, "batches"), partition_by="split"
        ),
        lambda: _store_counts(label_counts, output, "label_counts"),
        lambda: _store_counts(dictionary, output, "dictionary"),
    )
    save_report(
        spark,
        output,
        before_filtering=unfiltered_totals,
        after_filtering=filtered_totals,
        **observation.get,
    )
    return batches


def store_tokens(
    df: DataFrame, text: str, tokenizer: Tokenizer, output: str
) -> DataFrame:
    """Write and return the ``tokens`` table, replacing the text with ``tokens`` and ``token_ids``. Keeps all rows."""
    tokenized_df = tokenizer.tokenize(df, text).withColumn(
        "token_ids", tokenizer.fill_unknown(F.col("token_ids"))
    )
    return write_table(tokenized_df.drop(text), posixpath.join(output, "tokens"))


def store_spaced_tokens(
    df: DataFrame, text: str, vocabulary: DataFrame, output: str
) -> DataFrame:
    """Like ``store_tokens``, for space-delimited text. Needs no dictionary and outputs ``words`` and ``token_ids``."""
    tokenized_df = SpacedTokenizer(vocabulary).tokenize(df, text)
    return write_table(
        tokenized_df.drop(*{text} - {"words", "token_ids"}),
        posixpath.join(output, "tokens"),
    )


def store_encoded_batches(
    corpus: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Tokenize a corpus into full batches in ``row_no`` order, for reuse across epochs.

    Writes ``batches`` and ``dictionary`` under ``output``, and returns ``batches``.
    """
    valid_df = labels.filter_valid_rows(corpus).select("row_no", "label", "text")
    dictionary = labels.build_dictionary(labels.count_labels(valid_df))
    batched_df = join_summary(
        assign_batches(valid_df, [], order_by_id("row_no"), batch_size),
        dictionary,
        "label",
    )
    frame = tokenizer.frame(max_length)
    encoded_df = tokenizer.token_ids(batched_df).withColumn(
        "token_ids", frame.truncate(F.col("token_ids"))
    )
    # Pad after the shuffle, since padding makes up most of each input.
    batches = group_into_batches(
        encoded_df, [], ["row_no", "label_id", "token_ids"]
    ).select(
        "batch_no",
        F.expr("members.row_no AS row_nos"),
        F.expr("members.label_id AS label_ids"),
        F.transform("members.token_ids", frame.input_ids).alias("input_ids"),
        F.transform("members.token_ids", frame.attention_mask).alias("attention_masks"),
    )
    saved_batches, _ = run_concurrently(
        corpus.sparkSession,
        lambda: write_table(batches, posixpath.join(output, "batches")),
        lambda: write_table(dictionary, posixpath.join(output, "dictionary")),
    )
    return saved_batches
