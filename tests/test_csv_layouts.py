"""Tests for externally produced CSV files with compression and arbitrary column order."""

import bz2
import csv
import gzip
import io
import random

import pytest

from tests.support.compare import assert_rows_equal
from topicmill import cli


def to_csv_bytes(header: list[str], records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    return buffer.getvalue().encode("utf-8-sig")


def test_prepare_supports_custom_column_names(spark, tmp_path):
    records = [(f"title {gid}", "ab"[gid % 2], "checked", gid) for gid in range(10)]
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes(["title", "topic", "state", "id"], records))
    )
    cli.main(
        [
            "prepare",
            str(tmp_path / "export.csv.gz"),
            str(tmp_path / "out"),
            "--columns",
            "id",
            "topic",
            "title",
        ]
    )
    prepared_df = spark.read.parquet(str(tmp_path / "out" / "batches")).select(
        "gid", "label", "text"
    )
    assert_rows_equal(
        prepared_df, [(gid, topic, title) for title, topic, _, gid in records]
    )
