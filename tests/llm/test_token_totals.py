from pathlib import Path

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.frames import frame
from topicmill import storage
from topicmill.llm.queries import (
    PACKING_TOKENIZER,
    STORE_TOKENIZER,
    load_named_tokenizer,
)
from topicmill.llm.token_totals import (
    TokenTotals,
    count_tokens,
    to_delete_deltas,
    to_insert_deltas,
    to_update_deltas,
)

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens bigint"
WEB = ("web", "en", "v1")
BOOK = ("book", "de", "v1")
UNKNOWN = (None, None, "v1")


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path / "totals"))


def test_recount_migrates_totals_to_new_tokenizer_version(spark, totals):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "again", "again"]
    docs_df = frame(
        spark,
        "source string, lang string, text string",
        [("web", None, text) for text in texts],
    )
    docs_df = with_conflicting_columns(docs_df, "n_tokens", "tokenizer", "n_docs")
    old_tokenizer, new_tokenizer = (
        load_named_tokenizer(spark, name)
        for name in (PACKING_TOKENIZER, STORE_TOKENIZER)
    )
    totals.commit(to_insert_deltas(count_tokens(docs_df, old_tokenizer)), "load")
    totals.commit(
        to_update_deltas(
            count_tokens(docs_df, old_tokenizer), count_tokens(docs_df, new_tokenizer)
        ),
        "recount",
    )
    n_tokens = sum(len(reference_token_ids(STORE_TOKENIZER, text)) for text in texts)
    assert_rows_equal(
        totals.read(), [("web", None, new_tokenizer.version, len(texts), n_tokens)]
    )


def test_inserts_updates_and_deletes_are_applied_exactly_once(spark, totals):
    initial_df = frame(
        spark,
        COUNTS_SCHEMA,
        [(*WEB, 10), (*WEB, 10), (*WEB, 5), (*BOOK, 7), (*UNKNOWN, None)],
    )
    batches = [
        to_insert_deltas(initial_df),
        to_update_deltas(
            frame(spark, COUNTS_SCHEMA, [(*WEB, 5)]),
            frame(spark, COUNTS_SCHEMA, [(*WEB, 8)]),
        ),
        to_delete_deltas(frame(spark, COUNTS_SCHEMA, [(*BOOK, 7)])),
        to_insert_deltas(initial_df.limit(0)),
    ]
    assert collect_rows(totals.read()) == []
    assert [
        totals.commit(batches[batch_id], batch_id) for batch_id in (2, 0, 0, 1, 3, 2, 3)
    ] == [1, 1, 0, 1, 1, 0, 0]
    assert_rows_equal(
        TokenTotals(spark, totals.path).read(), [(*WEB, 3, 28), (*UNKNOWN, 1, 0)]
    )


def test_commit_size_is_constant_and_replayed_batches_are_skipped(spark, totals):
    batch_df = to_insert_deltas(frame(spark, COUNTS_SCHEMA, [(*WEB, 10)]))
    batch_ids = [f"../day/{day}" for day in range(7)]
    assert all(totals.commit(batch_df, batch_id) for batch_id in batch_ids)
    assert not any(totals.commit(batch_df, batch_id) for batch_id in batch_ids)
    assert_rows_equal(totals.read(), [(*WEB, 7, 70)])
    assert (
        len(
            {
                file.stat().st_size
                for file in Path(totals.path, "commits").glob("[0-9]*")
            }
        )
        == 1
    )


def test_failed_commit_leaves_totals_unchanged(spark, totals, monkeypatch):
    def fail_write(*_):
        raise OSError("the writer is lost")

    batch_df = to_insert_deltas(frame(spark, COUNTS_SCHEMA, [(*WEB, 10)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "create_file", fail_write)
        totals.commit(batch_df, "a")
    assert collect_rows(totals.read()) == [] and totals.commit(batch_df, "a")
    assert_rows_equal(totals.read(), [(*WEB, 1, 10)])


def test_conflicting_commit_retries_against_latest_totals(spark, totals, monkeypatch):
    def create_after_concurrent_commit(*args):
        monkeypatch.undo()
        totals.commit(
            to_insert_deltas(frame(spark, COUNTS_SCHEMA, [(*WEB, 1)])), "faster"
        )
        return storage.create_file(*args)

    monkeypatch.setattr(storage, "create_file", create_after_concurrent_commit)
    assert totals.commit(
        to_insert_deltas(frame(spark, COUNTS_SCHEMA, [(*WEB, 10)])), "slower"
    )
    assert_rows_equal(totals.read(), [(*WEB, 2, 11)])


def test_streaming_query_commits_micro_batches(spark, totals, tmp_path):
    frame(spark, COUNTS_SCHEMA, [(*WEB, 10), (*WEB, 1)]).write.parquet(
        str(tmp_path / "counts")
    )
    deltas_df = to_insert_deltas(
        spark.readStream.schema(COUNTS_SCHEMA).parquet(str(tmp_path / "counts"))
    )
    writer = deltas_df.writeStream.foreachBatch(totals.commit).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert_rows_equal(totals.read(), [(*WEB, 2, 11)])
