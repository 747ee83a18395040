import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, get_physical_plan
from topicmill.llm import queries, resampling


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams(text: str | None, buckets: int = 10_000, max_n: int = 2) -> list[int]:
    words = split_words(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]


def reference_resample(rows: list[tuple], targets: list[str | None]) -> list[tuple]:
    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * raw_total
            / ((raw_counts[bucket] + 1) * target_total)
            for bucket in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(ratios), weight, weight + noise, None])
    eligible = [
        row for row, (_, text) in zip(scored, rows) if len(split_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize(("buckets", "longest"), [(10_000, 2), (97, 1), (97, 4)])
def test_ngrams_do_not_cross_document_boundaries(spark, buckets, longest):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "two",
        "",
        "\0",
        "three\0four",
        "five.",
        generate_text(1, 60_000),
        *EDGE_CASE_TEXTS,
        "last",
    ]
    counts = resampling.count_ngram_buckets(
        documents(spark, enumerate(texts)).coalesce(1), buckets, longest
    )
    expected = Counter(
        bucket for text in texts for bucket in hash_ngrams(text, buckets, longest)
    )
    assert counts.tolist() == [expected[bucket] for bucket in range(buckets)]


def test_resampling_query_matches_reference(spark, corpus_dir):
    docs, targets = (
        pq.read_table(f"{corpus_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = reference_resample(
        list(zip(docs["doc_id"], docs["text"])), targets["text"]
    )
    assert_rows_equal(
        queries.benchmark_like_draw(spark, corpus_dir), expected, tolerance=0
    )


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_target(spark):
    rows = [
        (doc_id, generate_text(doc_id or 0, 15 + (doc_id or 9)))
        for doc_id in [None, *range(12)]
    ] * 3
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "score", "weight", "rank", "position", "n_words"
    )
    ranked_df = resampling.compute_sample_ranks(
        docs_df, resampling.ImportanceModel.fit(docs_df, docs_df.limit(0))
    )
    assert_rows_equal(
        ranked_df.drop("n_words"), reference_resample(rows, []), tolerance=0
    )


def test_ties_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "gumbel_noise", lambda *_: F.lit(0))
    docs_df = documents(
        spark, [(doc_id, generate_text(1, 20)) for doc_id in (3, None, -1, 2)]
    )
    ranked_df = resampling.compute_sample_ranks(
        docs_df, resampling.ImportanceModel.fit(docs_df, docs_df), percent=75
    )
    assert_rows_equal(
        ranked_df.select("doc_id", "rank"), [(-1, 1), (2, 2), (3, 3), (None, None)]
    )


def test_resample_favours_target_distribution_and_preserves_row_values(spark):
    target_vocab = "zu vi xo"
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 80, target_vocab)
                if doc_id % 4 == 0
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(200)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "key", "rank")
    model = resampling.ImportanceModel.fit(
        docs_df, documents(spark, [(0, generate_text(-1, 50_000, target_vocab))])
    )
    sampled_rows = resampling.resample(docs_df, model, percent=10).collect()
    assert len(sampled_rows) == 20 and set(sampled_rows) <= set(docs_df.collect())
    assert sum(row.doc_id % 4 == 0 for row in sampled_rows) >= 17
    assert "Exchange" not in get_physical_plan(
        resampling.add_importance_weights(docs_df, model)
    )


def test_most_unsampled_rows_are_filtered_before_join(spark, monkeypatch):
    filters = []
    original_filter = resampling.may_be_among
    monkeypatch.setattr(
        resampling,
        "may_be_among",
        lambda *args: filters.append(original_filter(*args)) or filters[0],
    )
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(2_000)]
    )
    model = resampling.ImportanceModel.fit(docs_df, docs_df.limit(0))
    expected = (
        resampling.compute_sample_ranks(docs_df, model, percent=10)
        .filter("rank IS NOT NULL")
        .select("doc_id")
        .collect()
    )
    assert_rows_equal(
        resampling.resample(docs_df, model, percent=10).select("doc_id"), expected
    )
    assert len(expected) == 200 <= docs_df.filter(filters[0]).count() < 300
    assert resampling.resample(docs_df, model, percent=0).isEmpty()


def test_reloaded_model_matches_fitted_model_on_unseen_texts(spark, tmp_path):
    raw_df, target_df = (
        documents(spark, [(seed, generate_text(seed, 500))]) for seed in (1, 2)
    )
    fitted = resampling.ImportanceModel.fit(
        raw_df, target_df, buckets=97, longest_gram=3
    )
    path = str(tmp_path / "gains")
    fitted.to_table(spark).repartition(3).write.parquet(path)
    reloaded = resampling.ImportanceModel.from_table(
        gains_df := spark.read.parquet(path)
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 200)]
    gains_per_doc = [fitted.gains[hash_ngrams(text, 97, 3)].tolist() for text in texts]
    expected = [
        (doc_id, sum(gains) // max(len(gains), 1))
        for doc_id, gains in enumerate(gains_per_doc)
    ]
    assert_rows_equal(
        resampling.add_importance_weights(
            documents(spark, enumerate(texts)), reloaded
        ).select("doc_id", "weight"),
        expected,
    )
    with pytest.raises(ValueError, match="gaps or repeats"):
        resampling.ImportanceModel.from_table(gains_df.union(gains_df))


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert queries.benchmark_like_draw(spark, empty_corpus_dir).collect() == []
