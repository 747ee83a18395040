"""Queries that run the corpus operators on a directory of tables. Large outputs are reported as digests.

Tokenizer files are loaded from the directory given by the ``TOKENIZER_DIR`` environment variable.
"""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import (
    clustering,
    decontamination,
    jaccard,
    language,
    packing,
    repeats,
    resampling,
    search,
    secrets,
    simhash,
)
from topicmill.llm.frames import document_key, stored
from topicmill.llm.token_store import write_token_store
from topicmill.llm.tokens import SharedTokenizer
from topicmill.storage import materialize_and_clean_up, create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
QUERY_SPACING, NEIGHBOURS = 50, 5
CLUSTERING_SCALE = 64
NEAR_DUPLICATE_SETTINGS = jaccard.JoinSettings(shingle_words=3, min_percent=90)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``benchmark`` table from Parquet."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def load_named_tokenizer(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> SharedTokenizer:
    """Load a tokenizer file from ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"set the environment variable TOKENIZER_DIR to the folder that holds {file_name}"
        )
    return SharedTokenizer.load(spark, posixpath.join(folder, file_name))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a third of the documents (``held_out``) from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = language.LanguageModel.fit(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product of the quantized vectors."""
    vector = search.quantize(F.col("embedding"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def packing_report(docs: DataFrame) -> DataFrame:
    """Return each document piece with its position in a 2,048-token sequence and the CRC-32 of its token ids."""
    pieces = packing.split_into_pieces(
        docs, load_named_tokenizer(docs.sparkSession, PACKING_TOKENIZER), PACKING_END_ID
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the placement of each document piece."""
    return packing_report(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, and the SHA-256 of the remainder.

    Passages of over 50 words can be shorter than 400 bytes, so those shared with other documents are also counted.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    shared_counts = materialize_and_clean_up(
        lambda: repeats.count_shared_passages(docs), stored
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    removal_stats = repeats.remove_repeated_substrings(docs).select(
        document_key().alias("key"),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        removal_stats.join(shared_counts, "key", "left")
        .drop("key")
        .fillna({"n_shared_passages": 0})
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read it back via its index and report each document's offset, token count and CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_named_tokenizer(spark, STORE_TOKENIZER)
    store = write_token_store(
        docs, tokenizer, STORE_END_ID, create_scratch_folder(spark)
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of fixed-pattern matches, and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_kinds = secrets.ASSIGN, secrets.ACCESS, secrets.HEX
    return secrets.find_secrets(
        docs, secrets.SecretModel.fit(secrets.bootstrap_samples(docs))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secret_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, with a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantized embedding's cluster and centroid digest after three k-means iterations with k = 16."""
    vector = search.quantize(F.col("embedding"), CLUSTERING_SCALE).alias("vector")
    result = clustering.cluster_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    )
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    clusters = result.clusters().select("cluster", "cluster_inertia", "inertia", digest)
    return result.assignments.join(F.broadcast(clusters), "cluster").selectExpr(
        "vec_id", "* EXCEPT (vec_id)"
    )


def _assignment_sql(number: int) -> str:
    return f"""
assigned{number} AS MATERIALIZED (
    SELECT vec_id, vector, cluster, centroid,
           list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, centroids{number} QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
),
centroids{number + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(means, centroid) AS centroid FROM centroids{number} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY i) AS means FROM (
            SELECT cluster, i, floor(sum(x) / count(*))::BIGINT AS mean
            FROM (SELECT cluster, unnest(range(64)) AS i, unnest(vector) AS x FROM assigned{number}) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""


VECTOR_CLUSTERS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector,
           row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS place
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids0 AS (SELECT place::INT AS cluster, vector AS centroid FROM vectors WHERE place < 16),
{",".join(map(_assignment_sql, range(4)))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned3
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct three-word shingle count and its group at a Jaccard threshold of 0.9."""
    return jaccard.similarity_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    ).drop("component_size")


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, least(len(words) + 1, 2)))
    ]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words FROM documents
    )
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, score and rank in a 25% sample, using the benchmark as the target."""
    docs = read_table(spark, data_dir, "documents")
    model = resampling.ImportanceModel.fit(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return resampling.compute_sample_ranks(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
