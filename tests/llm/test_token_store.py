import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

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
from topicmill.llm import perfect_hash, queries
from topicmill.llm.queries import STORE_TOKENIZER
from topicmill.llm.token_store import TokenStore, write_token_store
from topicmill.session import default_settings

TEXTS = {
    7 * i - 50: text
    for i, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(40))]
    )
}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_named_tokenizer(spark, STORE_TOKENIZER)


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("stores") / "with space"
    docs_df = with_conflicting_columns(
        documents(spark, reversed(TEXTS.items())), "shard", "offset", "part"
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        write_token_store(
            docs_df, tokenizer, 2, str(path), shard_bytes=500, keys_per_part=8
        )
    return path


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1_000, 60_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = (np.arange(size) * 3 - 5).view(np.uint64)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.hash_to_slots(
        keys, pilots[perfect_hash.hash_to_buckets(keys, size)], size
    )
    assert sorted(slots) == list(range(size)) and pilots.nbytes <= 2 * size + 4


def test_hash_function_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="must differ"):
        perfect_hash.find_pilots(np.array([1, 1], np.uint64))


def test_stored_token_ids_match_reference_tokenizer(spark, corpus_dir):
    expected, offset = [], 0
    for doc in table(corpus_dir, "documents"):
        ids = [*reference_token_ids(STORE_TOKENIZER, doc["text"]), 2]
        expected.append(
            (doc["doc_id"], offset, len(ids), zlib.crc32(ids_to_bytes(ids)))
        )
        offset += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, corpus_dir), expected)


def test_shards_contain_only_token_ids_in_key_order(spark, folder):
    shards = collect_rows(spark.read.parquet(str(folder / "shards")).orderBy("start"))
    ids = np.concatenate(
        [np.fromfile(folder / shard["file"], "<u2") for shard in shards]
    )
    assert len(shards) > 3
    assert ids.tolist() == [
        token_id
        for text in TEXTS.values()
        for token_id in [*reference_token_ids(STORE_TOKENIZER, text), 2]
    ]


def test_point_lookups_find_exactly_the_stored_keys(spark, folder):
    store = TokenStore(spark, str(folder))
    actual = {
        key: ids.tolist()
        for key in range(-60, 400)
        if (ids := store.get(key)) is not None
    }
    assert actual == {
        key: [*reference_token_ids(STORE_TOKENIZER, text), 2]
        for key, text in TEXTS.items()
    }


def test_fetch_ignores_missing_keys_and_orphan_files(spark, folder):
    (folder / "ids" / f"{0:020d}-left-by-a-lost-task.ids").write_bytes(b"\x01\x02\x03")
    keys_df = frame(spark, "doc_id bigint", zip([None, -50, -50, *range(0, 400, 2)]))
    expected_keys = [key for key in TEXTS if key == -50 or key >= 0 and key % 2 == 0]
    expected = [
        (key, ids_to_bytes([*reference_token_ids(STORE_TOKENIZER, TEXTS[key]), 2]))
        for key in expected_keys
    ]
    assert_rows_equal(
        TokenStore(spark, str(folder)).fetch(keys_df).select("doc_id", "ids"), expected
    )


def test_task_retry_after_partial_shard_write_does_not_affect_results(
    spark, tokenizer, tmp_path
):
    def flaky_encode(texts, end_id):
        if "last" in texts.to_pylist() and TaskContext.get().attemptNumber() == 0:
            raise OSError("an executor loss, made up for the test")
        return tokenizer.encode(texts, end_id)

    flaky_tokenizer = SimpleNamespace(
        version="v", greatest_id=tokenizer.greatest_id, encode=flaky_encode
    )
    docs_df = documents(spark, enumerate([*["a"] * 19, "last"]))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        store = write_token_store(docs_df, flaky_tokenizer, 2, str(tmp_path))
    assert (
        len(list(tmp_path.glob("ids/*.ids")))
        > spark.read.parquet(str(tmp_path / "shards")).count()
    )
    assert_rows_equal(
        store.fetch(docs_df).drop("ids"), [(key, 2 * key, 2) for key in range(20)]
    )


def test_completed_store_is_not_overwritten(spark, tokenizer, folder):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), tokenizer, 2, str(folder))


def test_handles_duplicate_and_null_keys_with_32_bit_token_ids(
    spark, tokenizer, tmp_path
):
    docs_df = documents(
        spark, [(1, "b b"), (1, "a"), (1, "a"), (None, "lost"), (2, "")]
    )
    store = write_token_store(docs_df, tokenizer, 70_000, str(tmp_path))
    first_doc_bytes = ids_to_bytes([*reference_token_ids(STORE_TOKENIZER, "a"), 70_000])
    assert_rows_equal(
        store.fetch(docs_df),
        [(1, 0, 2, first_doc_bytes), (2, 7, 1, ids_to_bytes([70_000]))],
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert collect_rows(queries.stored_token_ids(spark, empty_corpus_dir)) == []
