"""Class size caps, train/test splits, shuffling and sampling.

Randomness comes from hashing the seed with ``id_cols``, which together uniquely identify a row.
Results are therefore deterministic across runs and task retries, regardless of physical layout.
Functions that work per label expect labelled rows; see ``labels.filter_valid_rows``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.batching import BATCH_SIZE
from topicmill.operators.ranking import (
    apply_cutoffs,
    random_order,
    order_by_id,
    find_cutoffs,
    flag_top_n,
    with_position,
)

TEST_FRACTION = 0.2
SEED = 1

_SPLIT_SQL = "if(leading, 'test', 'train') AS split"


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return float(fraction)


def _test_row_count(n_rows: Column, test_share: float = TEST_FRACTION) -> Column:
    """Return the number of test rows: ``n_rows * test_share``, rounded down."""
    return F.floor(n_rows * _validate_fraction(test_share))


def _sample_test_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    quota: Column,
    seed: int,
) -> DataFrame:
    flagged = flag_top_n(df, group_cols, random_order(id_cols, seed, "split"), quota)
    return flagged.select(*df.columns, F.expr(_SPLIT_SQL))


def cap_classes(corpus: DataFrame, id_cols: Sequence[str], cap: int) -> DataFrame:
    """Keep each label's first ``cap`` rows by ``id_cols``; add 1-based ``class_rank`` and uncapped ``class_size``."""
    capped = with_position(corpus, ["label"], order_by_id(*id_cols), limit=cap)
    return capped.select(
        *corpus.columns,
        F.expr("position + 1 AS class_rank"),
        F.expr("group_size AS class_size"),
    )


def holdout(
    df: DataFrame, id_cols: Sequence[str], test_rows: int, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_rows`` random rows and 'train' for the rest."""
    return _sample_test_rows(df, [], id_cols, F.lit(test_rows), seed)


def build_stratified_splitter(
    keys_df: DataFrame,
    id_cols: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Callable[[DataFrame], DataFrame]:
    """Build a function, from ids and labels alone, that applies ``stratified_split`` to any table of the same rows."""
    order = random_order(id_cols, seed, "split")
    cutoffs = find_cutoffs(
        keys_df, ["label"], order, _test_row_count(F.col("group_size"), test_share)
    )
    return lambda df: apply_cutoffs(df, ["label"], order, cutoffs).select(
        *df.columns, F.expr(_SPLIT_SQL)
    )


def stratified_split(
    corpus: DataFrame,
    id_cols: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for an exact, randomly sampled fraction of each label and 'train' for the rest."""
    return build_stratified_splitter(corpus, id_cols, test_share, seed)(corpus)


def systematic_split(
    corpus: DataFrame, id_cols: Sequence[str], test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add ``split``: 'test' at regular intervals within each label ordered by ``id_cols``, such as every fifth row."""
    is_test = _test_row_count(F.col("position") + 1, test_share) > _test_row_count(
        F.col("position"), test_share
    )
    split = F.when(is_test, "test").otherwise("train")
    return with_position(corpus, ["label"], order_by_id(*id_cols)).select(
        *corpus.columns, split.alias("split")
    )


def assign_folds(
    corpus: DataFrame, id_cols: Sequence[str], num_folds: int
) -> DataFrame:
    """Add a 0-based ``fold``, assigned round-robin within each label ordered by ``id_cols``."""
    if num_folds < 2:
        raise ValueError(f"there must be at least two folds, not {num_folds}")
    ranked = with_position(corpus, ["label"], order_by_id(*id_cols))
    return ranked.select(
        *corpus.columns, F.expr(f"int(position % {num_folds:d}) AS fold")
    )


def split_capped(
    capped: DataFrame,
    id_cols: Sequence[str],
    cap: int,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    share_after_cap: bool = False,
) -> DataFrame:
    """Add ``split`` and each label's test row count, ``n_test``, to the result of ``cap_classes``.

    ``test_share`` applies to a label's size before capping, so the test split keeps the corpus's
    class distribution, and a low cap can leave a large label without training rows. With
    ``share_after_cap`` it applies to the capped size.
    """
    capped_size = F.least("class_size", F.lit(cap))
    quota = F.least(
        capped_size,
        _test_row_count(
            capped_size if share_after_cap else F.col("class_size"), test_share
        ),
    )
    return _sample_test_rows(
        capped.withColumn("n_test", quota),
        ["label", "n_test"],
        id_cols,
        F.col("n_test"),
        seed,
    )


def hash_split(
    df: DataFrame,
    id_cols: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` by hashing each row's ids. Split sizes are approximate, but a row's assignment never changes."""
    row_hash = F.shiftrightunsigned(
        F.expr(random_order(id_cols, seed, "split").keys[0]), 11
    )
    is_test = row_hash < int(_validate_fraction(test_share) * 2**53)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def shuffle(df: DataFrame, id_cols: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``seq``, each row's 0-based position in a random permutation of its split."""
    ranked = with_position(df, ["split"], random_order(id_cols, seed, "shuffle"))
    return ranked.select(*df.columns, F.expr("position AS seq"))


def stratified_sample(
    corpus: DataFrame, id_cols: Sequence[str], downsample_factor: int, seed: int = SEED
) -> DataFrame:
    """Randomly sample ``1 / downsample_factor`` of each label's rows, rounded up, and add the full ``class_size``."""
    quota = F.expr(
        f"(group_size + {downsample_factor - 1:d}) div {downsample_factor:d}"
    )
    flagged = flag_top_n(
        corpus, ["label"], random_order(id_cols, seed, "sample"), quota
    )
    return flagged.filter("leading").select(
        *corpus.columns, F.expr("group_size AS class_size")
    )


def with_split_sizes(
    label_counts: DataFrame, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add ``n_train`` and ``n_test``, the sizes that ``stratified_split`` produces from each label's ``n_rows``."""
    n_test = _test_row_count(F.col("n_rows"), test_share)
    return label_counts.withColumns(
        {"n_train": F.col("n_rows") - n_test, "n_test": n_test}
    )


def summarize_splits(
    label_counts: DataFrame,
    caps: Sequence[int | None],
    test_share: float = TEST_FRACTION,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Count the rows, labels and full batches of each split under each cap, using only the label counts."""
    split_stats = []
    for cap in caps:
        capped_size = (
            F.col("n_rows") if cap is None else F.expr(f"least(n_rows, {cap:d})")
        )
        test_size = F.least(capped_size, _test_row_count(F.col("n_rows"), test_share))
        for split, size in (("train", capped_size - test_size), ("test", test_size)):
            split_stats.append(
                F.struct(
                    F.expr(f"'{str(cap).lower()}' AS cap"),
                    F.expr(f"'{split}' AS split"),
                    F.zeroifnull(F.sum(size)).alias("n_rows"),
                    F.count_if(size > 0).alias("n_labels"),
                )
            )
    sizes = label_counts.agg(F.array(split_stats).alias("outcomes")).selectExpr(
        "inline(outcomes)"
    )
    return sizes.selectExpr(
        "*",
        f"n_rows div {batch_size:d} AS batches",
        f"n_rows - n_rows % {batch_size} AS rows_used",
        f"n_rows % {batch_size} AS rows_dropped",
    )
