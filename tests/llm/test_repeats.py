import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows, table
from topicmill.llm import queries
from topicmill.llm.batches import to_bytes
from topicmill.llm.prefix_free import PrefixFreeParse, find_repeat_starts
from topicmill.llm.repeats import (
    BLOCK_BYTES,
    count_shared_passages,
    remove_repeated_substrings,
)

PIECES = [
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"\x00" * 9,
    b"abababababab",
    b"the same long phrase again",
]
REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=14).map(b"".join), min_size=1, max_size=5
)


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\x01" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"\x01+", repeat_mask)], remaining)
        )
    return results


def reference_shared_passage_counts(texts: list[str | None], length: int) -> list[int]:
    """Count each text's distinct passages of `length` words that also occur in another text."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    passage_sets = [
        {hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)}
        for words in tokenized
    ]
    doc_freq = Counter(passage for passages in passage_sets for passage in passages)
    return [
        sum(doc_freq[passage] > 1 for passage in passages) for passages in passage_sets
    ]


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_TEXTS.filter(any), st.sampled_from([2, 5, 64]))
def test_prefix_free_parse_sorts_suffixes(texts, phrase_bytes):
    data, bounds = to_bytes(pa.array(texts))
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    order, _ = PrefixFreeParse(data, bounds, phrase_bytes).sort(np.arange(len(data)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_TEXTS, st.integers(1, 60), st.sampled_from([2, 5, 64]))
def test_find_repeat_starts_matches_brute_force(texts, length, phrase_bytes):
    windows = [text[i : i + length] for text in texts for i in range(len(text))]
    counts = Counter(windows)
    expected = [len(window) == length and counts[window] > 1 for window in windows]
    assert (
        find_repeat_starts(pa.array(texts), length, phrase_bytes).tolist() == expected
    )


def test_repeated_passages_matches_reference(spark, corpus_dir):
    docs = table(corpus_dir, "documents")
    expected = []
    for doc, (spans, remaining) in zip(
        docs, reference_remove_repeats([doc["text"] for doc in docs], 400)
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc["doc_id"],
                n_removed + len(remaining),
                n_removed,
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert any(0 < row[2] < row[1] for row in expected)
    shared_counts = reference_shared_passage_counts([doc["text"] for doc in docs], 51)
    assert_rows_equal(
        queries.repeated_passages(spark, corpus_dir),
        [(*row, n) for row, n in zip(expected, shared_counts)],
    )


def test_short_word_passages_are_counted_only_across_documents(spark):
    passage = " ".join(map(str, range(60)))
    unshared = generate_text(1, 80)
    texts = [
        f"a {passage}",
        passage.replace(" ", "\n")[:142],
        f"{passage[:139]} b",
        f"{unshared} {unshared}",
        *EDGE_CASE_TEXTS,
    ]
    texts += ["x " * 100_000, "X\t" * 51, f"{passage} " * 3]
    rows = [*enumerate(texts), *[(None, generate_text(2, 55))] * 2]
    expected = dict(
        zip(
            (doc_id for doc_id, _ in rows),
            reference_shared_passage_counts([text for _, text in rows], 51),
        )
    )
    assert [expected[doc_id] for doc_id in (0, 1, 2, 3, None)] == [10, 1, 0, 0, 5]
    result_df = count_shared_passages(
        with_conflicting_columns(documents(spark, rows), "key", "piece", "id")
    )
    assert_rows_equal(
        result_df.select("key.doc_id", "n_shared_passages"),
        [row for row in expected.items() if row[1]],
    )


@pytest.mark.parametrize("block_bytes", [150, BLOCK_BYTES])
def test_handles_skewed_anchors_periodic_texts_and_edge_cases(spark, block_bytes):
    rng = random.Random(1)
    passage = generate_text(0, 30)
    min_repeat = "0123456789" + generate_text(1, 30)[:22]
    texts = [
        f"{generate_text(seed, 6)}{passage[rng.randrange(60) :]}{generate_text(-seed - 1, 3)}"
        for seed in range(2, 60)
    ]
    texts += [
        f"<{min_repeat}>",
        f"[{min_repeat}]",
        f"({min_repeat[:-1]})",
        min_repeat[:16],
        min_repeat[16:],
    ]
    texts += ["é" + min_repeat[::-1], "©" + min_repeat[::-1]]
    texts += [
        "y" * 32,
        "z" * 33,
        "x" * 5_000,
        "uvw" * 12,
        "".join(rng.choices("01", k=3_000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        *[(500, generate_text(500, 20))] * 2,
        (500, generate_text(501, 20)),
        (None, f"no id {passage}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "spans", "id", "bytes", "kept"
    )
    result_df = remove_repeated_substrings(docs_df, 32, block_bytes).select(
        "doc_id", "removed.start", "removed.end", "kept", "key"
    )
    expected = [
        (
            doc_id,
            [start for start, _ in spans],
            [end for _, end in spans],
            remaining,
            "theirs",
        )
        for (doc_id, _), (spans, remaining) in zip(
            rows, reference_remove_repeats([text for _, text in rows], 32)
        )
    ]
    assert_rows_equal(result_df, expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert collect_rows(queries.repeated_passages(spark, empty_corpus_dir)) == []
