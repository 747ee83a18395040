import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ids_to_bytes,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows, table
from tests.support.frames import frame
from topicmill.llm import packing, queries
from topicmill.llm.packing_plan import plan_layouts

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def group_and_check_sequences(rows: list[dict], capacity: int) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            previous["length"] for previous in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_layouts_preserve_length_histogram(histogram):
    length_counts = Counter()
    for layout in plan_layouts(histogram, 40):
        assert layout.sequences > 0 and 0 <= layout.room == 40 - sum(
            size * copies for size, copies in layout.runs
        )
        for size, copies in layout.runs:
            length_counts[size] += copies * layout.sequences
    assert length_counts == histogram


def test_gaps_are_filled_exactly_by_one_two_or_three_pieces():
    layouts = plan_layouts(Counter([70, 30, 65, 20, 15, 61, 14, 13, 12, 50, 40]), 100)
    actual = [(layout.room, [size for size, _ in layout.runs]) for layout in layouts]
    assert actual == [
        (0, [70, 30]),
        (0, [65, 20, 15]),
        (0, [61, 14, 13, 12]),
        (10, [50, 40]),
    ]


def test_exact_fill_saves_a_sequence_over_best_fit():
    assert (
        sum(layout.sequences for layout in plan_layouts({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )


def test_exact_fill_respects_available_piece_counts():
    assert [layout.room for layout in plan_layouts({6: 1, 2: 1}, 10)] == [2]


def test_remaining_pieces_are_packed_by_best_fit():
    assert {layout.runs for layout in plan_layouts({12: 1, 15: 1, 4: 1}, 20)} == {
        ((12, 1),),
        ((15, 1), (4, 1)),
    }


@pytest.mark.parametrize("hot_length", [None, 520, 700])
def test_exact_fill_never_uses_more_sequences_than_best_fit(hot_length):
    lengths = (
        np.random.default_rng(2).lognormal(math.log(800), 0.9, 600).astype(int) % 2048
        + 1
    ).tolist()
    lengths += [hot_length] * 300 if hot_length else []
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=None,
        )
        free_capacities.append(
            (free_capacities.pop(free_capacities.index(best_fit)) if best_fit else 2048)
            - length
        )
    assert sum(
        layout.sequences for layout in plan_layouts(Counter(lengths), 2048)
    ) <= len(free_capacities)


@pytest.mark.parametrize("median", [30, 600])
def test_large_corpus_plan_is_compact_with_high_utilization(median):
    lengths = (
        np.random.default_rng(1).lognormal(math.log(median), 1, 100_000).astype(int)
        % 2048
        + 1
    )
    layouts = plan_layouts(
        {size: count * 10**6 for size, count in Counter(lengths.tolist()).items()}, 2048
    )
    assert (
        sum(layout.sequences for layout in layouts)
        <= 1.001 * lengths.sum() * 10**6 / 2048
    )
    assert sum(len(layout.runs) for layout in layouts) < 10 * 2048


def test_query_matches_reference_tokenizer_with_near_optimal_packing(spark, corpus_dir):
    expected = []
    for doc in table(corpus_dir, "documents"):
        ids = [*reference_token_ids(queries.PACKING_TOKENIZER, doc["text"]), 0]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    start // 2048,
                    start,
                    len(piece),
                    zlib.crc32(ids_to_bytes(piece)),
                )
            )
    rows = collect_rows(queries.packed_pieces(spark, corpus_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    assert (
        len(group_and_check_sequences(rows, 2048))
        <= math.ceil(sum(row["length"] for row in rows) / 2048) + 1
    )


def test_sequences_contain_token_ids_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_text(1, 40)),
        (20, generate_text(1, 40)),
        (21, "a " * 15),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "length")
    pieces = packing.split_into_pieces(
        docs,
        queries.load_named_tokenizer(spark, queries.PACKING_TOKENIZER),
        0,
        capacity=16,
    )
    packed = packing.pack(pieces, capacity=16).cache()
    sequences = group_and_check_sequences(collect_rows(packed), 16)
    assert_rows_equal(
        packing.assemble_sequences(packed).select("sequence_id", "ids", "doc_ids"),
        [
            (
                seq_id,
                b"".join(piece["ids"] for piece in seq),
                [piece["doc_id"] for piece in seq],
            )
            for seq_id, seq in sequences.items()
        ],
    )
    packed.unpersist()
    total_tokens = sum(piece["length"] for seq in sequences.values() for piece in seq)
    assert total_tokens == sum(
        len(reference_token_ids(queries.PACKING_TOKENIZER, text)) + 1
        for _, text in rows
    )


def test_equal_length_pieces_and_extra_columns_are_preserved(spark):
    pieces = frame(
        spark,
        PIECES_SCHEMA,
        [*((i % 100, 0, 3) for i in range(300)), (1, 1, None), (1, 2, 0)],
    )
    rows = collect_rows(
        packing.pack(
            with_conflicting_columns(pieces, "position", "payload", "copies", "offset"),
            capacity=10,
        )
    )
    assert len(rows) == 300 and len(group_and_check_sequences(rows, 10)) == 100
    assert {
        row[name]
        for row in rows
        for name in ("position", "payload", "copies", "odd.name")
    } == {"theirs"}


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="longer than the capacity"):
        packing.pack(frame(spark, PIECES_SCHEMA, [(1, 0, 11)]), capacity=10)


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    assert collect_rows(queries.packed_pieces(spark, empty_corpus_dir)) == []
