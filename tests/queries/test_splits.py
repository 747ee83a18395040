"""Test that the randomized queries produce the expected sizes and sample without bias."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.support import brute_force
from tests.support.compare import collect_rows, table
from topicmill.queries import splits


def assert_same_headlines(actual, expected):
    assert sorted((row["row_no"], row["label"]) for row in actual) == [
        (row["row_no"], row["label"]) for row in expected
    ]


def held_out(rows) -> Counter:
    return Counter(row["label"] for row in rows if row["split"] == "test")


def one_fifth_label_counts(rows) -> Counter:
    return Counter(
        {label: n // 5 for label, n in Counter(row["label"] for row in rows).items()}
    )


def holdout_flags_by_decile(rows) -> list[np.ndarray]:
    return np.array_split(
        [row["split"] == "test" for row in sorted(rows, key=lambda row: row["row_no"])],
        10,
    )


def assert_uniform_split(rows):
    fraction = held_out(rows).total() / max(len(rows), 1)
    for decile in holdout_flags_by_decile(rows):
        assert abs(decile.sum() - fraction * len(decile)) <= 5 * math.sqrt(
            len(decile) * fraction * (1 - fraction)
        )


def test_holdout_sample(spark, data_dir):
    rows = collect_rows(splits.holdout_sample(spark, data_dir))
    assert_same_headlines(rows, table(data_dir, "headlines"))
    assert held_out(rows).total() == len(rows) // 5
    assert_uniform_split(rows)


def test_stratified_split(spark, data_dir):
    rows = collect_rows(splits.stratified_split(spark, data_dir))
    assert_same_headlines(rows, brute_force.usable_headlines(data_dir))
    assert held_out(rows) == one_fifth_label_counts(rows)
    assert_uniform_split(rows)


def test_capped_stratified_split(spark, data_dir):
    valid_rows = brute_force.usable_headlines(data_dir)
    capped_rows = []
    label_counts = Counter()
    for row in valid_rows:
        if label_counts[row["label"]] < len(valid_rows) // 25:
            label_counts[row["label"]] += 1
            capped_rows.append(row)
    quotas = one_fifth_label_counts(valid_rows) & label_counts
    rows = collect_rows(splits.capped_stratified_split(spark, data_dir))
    assert_same_headlines(rows, capped_rows)
    assert held_out(rows) == quotas
    assert all(row["n_test"] == quotas[row["label"]] for row in rows)


def test_approx_stratified_split(spark, data_dir):
    rows = collect_rows(splits.approx_stratified_split(spark, data_dir))
    assert_same_headlines(rows, brute_force.usable_headlines(data_dir))
    flags_by_label = defaultdict(list)
    for row in rows:
        flags_by_label[row["label"]].append(row["split"] == "test")
    for flags in [
        *flags_by_label.values(),
        *holdout_flags_by_decile(rows),
        np.concatenate(holdout_flags_by_decile(rows)),
    ]:
        assert abs(sum(flags) - len(flags) / 5) <= 2 * math.sqrt(len(flags)) + 1


def test_seeded_shuffle(spark, data_dir):
    rows = sorted(
        collect_rows(splits.seeded_shuffle(spark, data_dir)),
        key=lambda row: row["example_id"],
    )
    assert [[*row.values()][:3] for row in rows] == [
        [*row.values()][:3] for row in table(data_dir, "hidden_states")
    ]
    for split in {row["split"] for row in rows}:
        split_rows = [row for row in rows if row["split"] == split]
        for ordered_rows in (
            split_rows,
            sorted(split_rows, key=lambda row: row["label"] or ""),
        ):
            indices = [row["seq"] for row in ordered_rows]
            assert sorted(indices) == list(range(len(indices)))
            assert len(indices) < 2 or abs(
                np.corrcoef(indices, range(len(indices)))[0, 1]
            ) < 5 / math.sqrt(len(indices))


def test_prepare_training_set(spark, data_dir):
    rows = collect_rows(splits.prepare_training_set(spark, data_dir))
    records = brute_force.read_corpus_records(data_dir)
    valid_records = [
        (file_id, gid, *rest) for file_id, _, gid, *rest in records if None not in rest
    ]
    assert Counter(
        (row["file_id"], row["gid"], row["label"], row["text"]) for row in rows
    ) == Counter(valid_records)
    counts = Counter(row["label"] for row in rows)
    ranked_labels = enumerate(brute_force.sort_labels_by_count_desc(counts))
    expected_labels = {
        (label, label_id, min(counts.values()) / counts[label])
        for label_id, label in ranked_labels
    }
    assert {
        (row["label"], row["label_id"], row["weight"]) for row in rows
    } == expected_labels
    assert held_out(rows) == one_fifth_label_counts(rows)
    for split in ("train", "test"):
        positions = Counter(
            (row["batch_no"], row["pos"]) for row in rows if row["split"] == split
        )
        n_batches, remainder = divmod(positions.total(), 16)
        assert positions == Counter(
            [divmod(i, 16) for i in range(16 * n_batches)] + [(None, None)] * remainder
        )
