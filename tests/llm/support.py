"""Small corpora for the tests of the corpus operators. All texts are made up for the tests."""

import os
import random
from functools import cache

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.frames import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 5678",
    "two words",
    "İstanbul ΣΟΦΟΣ straße e\u0301 🚲 漢字\u00a0 x\u2003\u3000 y\x85",
    "nul\x00byte and \x1f unit",
    "it's  they'll 'quoted' ''s <|endoftext|> end. ",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta re on"
) -> str:
    """Generate deterministic sentences of synthetic words built from ``syllables``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return frame(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one with a dot in its name."""
    return df.withColumns(dict.fromkeys([*column_names, "odd.name"], F.lit("theirs")))


def run_duckdb_query(corpus_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the documents and embeddings tables in ``corpus_dir`` and return all rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return conn.execute(sql).fetchall()


@cache
def library_tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_ids(file_name: str, text: str | None) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and return the token IDs."""
    return library_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
