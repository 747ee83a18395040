import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import documents, with_conflicting_columns
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    table,
)
from tests.support.frames import frame
from topicmill.llm import decontamination, queries
from topicmill.llm.batches import RollingHash

BENCHMARK_ITEMS = [
    (9, "a b c d"),
    (10, "C d é"),
    (10, "C d é"),
    (2, "solo"),
    (None, "no id"),
    (3, None),
    (4, " - "),
]
ROWS = [
    (1, "🚲 A, b_c  d é! end"),
    (2, "x a b"),
    (3, "c solos É solo"),
    (3, "c solos É solo"),
    (None, "no id"),
    (5, None),
    (6, ""),
]


def split_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


@pytest.fixture
def benchmark(spark):
    return frame(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


def test_query_matches_brute_force_ngram_scan(spark, corpus_dir):
    item_ids_by_ngram, expected = defaultdict(set), []
    for item in table(corpus_dir, "benchmark"):
        words = split_words(item["text"])
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[i : i + 10]].add(str(item["item_id"]))
    for doc in table(corpus_dir, "documents"):
        words = split_words(doc["text"])
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - width + 1):
                if matched_ids := item_ids_by_ngram.get(words[i : i + width]):
                    hit_positions.update(range(i, i + width))
                    item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert sum(row[-1] for row in expected) > 1
    assert_rows_equal(queries.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_bytes", [12, decontamination.MAX_BROADCAST_TEXT_BYTES])
def test_hits_are_independent_of_benchmark_chunk_size(spark, benchmark, max_bytes):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "overlap", "result", "n_hit"
    )
    result = decontamination.find_contamination(docs, benchmark, 3, max_bytes)
    assert_rows_equal(
        result.selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "hit_spans.start",
            "hit_spans.end",
            "item_ids",
            "overlap",
        ),
        [
            (1, 7, 5, [2], [13], ["10", "9"], "theirs"),
            (2, 3, 0, [], [], [], "theirs"),
            *[(3, 4, 1, [10], [14], ["2"], "theirs")] * 2,
            (None, 2, 2, [0], [5], [], "theirs"),
            (5, 0, 0, [], [], [], "theirs"),
            (6, 0, 0, [], [], [], "theirs"),
        ],
    )


def test_documents_are_dropped_in_one_scan_without_a_shuffle(spark, benchmark):
    clean_docs = decontamination.drop_contaminated(documents(spark, ROWS), benchmark, 3)
    assert get_physical_plan(clean_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_docs)
    assert_rows_equal(clean_docs, [(2, "x a b"), (5, None), (6, "")])


def test_contaminated_spans_are_removed(spark, benchmark):
    expected = [
        (1, "🚲 ! end"),
        (2, "x a b"),
        *[(3, "c solos É ")] * 2,
        (None, ""),
        (5, None),
        (6, ""),
    ]
    result = decontamination.cut_contaminated_spans(
        with_conflicting_columns(documents(spark, ROWS), "overlap"), benchmark, 3
    )
    assert_rows_equal(result, [(*row, "theirs", "theirs") for row in expected])


def test_hash_collision_is_not_a_match(spark):
    # A Thue-Morse word and its complement collide under every polynomial hash modulo 2^64.
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(2_048))
        for letters in ("ab", "ba")
    )
    word_hash, complement_hash = (
        RollingHash().windows(np.frombuffer(text.encode(), np.uint8), 2_048)
        for text in (word, complement)
    )
    assert word_hash == complement_hash
    items = frame(spark, "item_id bigint, text string", [(1, word)])
    assert_rows_equal(
        decontamination.drop_contaminated(
            documents(spark, [(1, word), (2, complement)]), items
        ),
        [(2, complement)],
    )


def test_empty_benchmark_keeps_all_documents(spark, benchmark):
    assert_rows_equal(
        decontamination.drop_contaminated(documents(spark, ROWS), benchmark.limit(0)),
        ROWS,
    )


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    assert collect_rows(queries.benchmark_overlap(spark, empty_corpus_dir)) == []
