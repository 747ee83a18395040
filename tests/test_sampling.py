from collections import Counter

import pytest

from tests.support.compare import collect_rows
from tests.support.frames import make_corpus
from topicmill.operators import sampling
from topicmill.operators.batching import assign_batches
from topicmill.plans.preparation import SplitSettings, filter_eligible_rows, split_rows

ID_COLUMNS = ["row_no"]


@pytest.mark.parametrize(
    ("class_sizes", "settings", "rows", "batches"),
    [
        ([10_136, 6_824], SplitSettings(class_cap=7_000), (10_433, 3_391), (652, 211)),
        (
            [10_136, 6_824],
            SplitSettings(class_cap=7_000, share_after_cap=True),
            (11_060, 2_764),
            (691, 172),
        ),
        ([100], SplitSettings(class_cap=10), (0, 10), (0, 0)),
        ([100, 4, 1], SplitSettings(), (85, 20), (5, 1)),
        (
            [100, 9, 10, 50],
            SplitSettings(labels=("0", "1", "2"), min_label_count=10),
            (88, 22),
            (5, 1),
        ),
        # test_share is a double, so 0.29 * 100 evaluates to just under 29.
        ([100], SplitSettings(test_share=0.29), (72, 28), (4, 1)),
    ],
)
def test_split_and_batch_sizes(spark, class_sizes, settings, rows, batches):
    split_df = split_rows(
        filter_eligible_rows(make_corpus(spark, class_sizes), settings),
        ID_COLUMNS,
        settings,
    )
    batched_rows = collect_rows(
        assign_batches(split_df, ["split"], settings.batch_order(ID_COLUMNS))
    )
    row_counts = Counter(row["split"] for row in batched_rows)
    batch_counts = Counter(row["split"] for row in batched_rows if row["pos"] == 0)
    assert (
        (row_counts["train"], row_counts["test"]),
        (batch_counts["train"], batch_counts["test"]),
    ) == (rows, batches)


@pytest.mark.parametrize(
    "draw",
    [
        lambda corpus, seed: sampling.holdout(corpus, ID_COLUMNS, 50, seed),
        lambda corpus, seed: sampling.stratified_split(corpus, ID_COLUMNS, seed=seed),
        lambda corpus, seed: sampling.hash_split(corpus, ID_COLUMNS, seed=seed),
        lambda corpus, seed: sampling.stratified_sample(corpus, ID_COLUMNS, 10, seed),
        lambda corpus, seed: sampling.shuffle(
            corpus.withColumnRenamed("label", "split"), ID_COLUMNS, seed
        ),
    ],
    ids=["holdout", "stratified", "stable", "sample", "shuffle"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    corpus = make_corpus(spark, [200, 70, 3])
    baseline = set(draw(corpus, 1).collect())
    assert set(draw(corpus.repartition(7), 1).collect()) == baseline
    assert set(draw(corpus, 2).collect()) != baseline


def test_systematic_split_holds_out_every_fifth_row_per_label_after_capping(spark):
    split_df = split_rows(
        make_corpus(spark, [40, 4, 11]).repartition(3),
        ID_COLUMNS,
        SplitSettings(class_cap=16, in_order=True),
    )
    assert sorted(
        row.row_no for row in split_df.filter("split = 'test'").collect()
    ) == [4, 9, 14, 48, 53]
    assert split_df.count() == 31


def test_hash_split_assignments_are_stable_when_rows_are_added(spark):
    before, after = (
        set(sampling.hash_split(make_corpus(spark, sizes), ID_COLUMNS).collect())
        for sizes in ([300], [900, 50])
    )
    assert before < after


def test_rejects_out_of_range_test_share(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.stratified_split(make_corpus(spark, [5]), ID_COLUMNS, test_share=20)
