import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_root) -> str:
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    texts = [*EDGE_CASE_TEXTS, None, generate_text(1, 30_000)]
    unit_vec = [0.125] * 64
    vectors = [
        None,
        [None, *unit_vec[1:]],
        [float("nan"), *unit_vec[1:]],
        [*unit_vec[1:], -float("inf")],
        unit_vec,
        unit_vec,
        [0.0] * 64,
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": (i - 3) * 2**40 - 1, "text": text}
            for i, text in enumerate(texts)
        ],
        "embeddings": [
            {"vec_id": -50 * i, "embedding": vector}
            for i, vector in enumerate(vectors, 1)
        ],
        "benchmark": [
            {"item_id": 1000, "text": "Two, WORDS!"},
            {"item_id": 1001},
            {"item_id": 1002, "text": "..."},
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in _SCHEMAS.items():
        rows = (
            pq.read_table(sample_root / "sf0.001" / f"{name}.parquet").to_pylist()
            + edge_case_rows[name]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in _SCHEMAS.items():
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
