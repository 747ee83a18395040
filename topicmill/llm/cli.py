"""CLI for running the corpus operators on Parquet tables: ``python -m topicmill.llm <command> --help``."""

import argparse
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import (
    clustering,
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    repeats,
    resampling,
    search,
    secrets,
    simhash,
    token_totals,
)
from topicmill.llm.license_templates import read_templates
from topicmill.llm.token_store import write_token_store
from topicmill.llm.tokens import SharedTokenizer
from topicmill.session import session_builder

Args = argparse.Namespace

_TOKENIZER_OPTIONS = {
    "--tokenizer": {"required": True, "help": "JSON file of the tokenizers library"}
}
_END_ID_OPTIONS = {
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that follows each document",
    }
}


def _fit_importance_model(
    spark: SparkSession, docs: DataFrame, args: Args
) -> resampling.ImportanceModel:
    if bool(args.target) == bool(args.model):
        raise ValueError("give either --target or --model")
    if args.model:
        return resampling.ImportanceModel.from_table(spark.read.parquet(args.model))
    return resampling.ImportanceModel.fit(
        docs, spark.read.parquet(args.target), args.buckets
    )


def identify_languages(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Add each document's language and score."""
    labelled = spark.read.parquet(args.labelled) if args.labelled else docs
    language.identify_languages(
        docs, language.LanguageModel.fit(labelled, args.sample_size)
    ).write.parquet(args.output)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Keep one document of each SimHash group."""
    simhash.drop_near_duplicates(
        docs, args.shingle_words, args.max_distance
    ).write.parquet(args.output)


def remove_repeats(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Cut long repeated strings out of the texts. A character that a cut splits becomes U+FFFD."""
    deduped = repeats.remove_repeated_substrings(docs, args.min_length)
    deduped.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop(
        "kept"
    ).write.parquet(args.output)


def decontaminate(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Remove the documents, or only the spans, that hold benchmark text."""
    decontaminate_fn = (
        decontamination.cut_contaminated_spans
        if args.spans
        else decontamination.drop_contaminated
    )
    decontaminate_fn(
        docs, spark.read.parquet(args.benchmark), args.window_words
    ).write.parquet(args.output)


def redact_secrets(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Replace the secrets in the texts by a placeholder."""
    samples = (
        spark.read.parquet(args.samples)
        if args.samples
        else secrets.bootstrap_samples(docs)
    )
    secrets.redact_secrets(
        docs, secrets.SecretModel.fit(samples), args.min_ratio
    ).write.parquet(args.output)


def scan_licenses(spark: SparkSession, files: DataFrame, args: Args) -> None:
    """Find the licence of each file in a table with repo, path and text."""
    templates = read_templates(spark, args.templates) if args.templates else None
    licenses.scan_licenses(files, templates, args.min_similarity).write.parquet(
        args.output
    )


def nearest(spark: SparkSession, embeddings: DataFrame, args: Args) -> None:
    """Find each query's highest inner products in a table with vec_id and embedding."""
    vector_col = search.quantize(F.col("embedding"), args.scale).alias("vector")
    queries, candidates = (
        df.select("vec_id", vector_col)
        for df in (spark.read.parquet(args.queries), embeddings)
    )
    search.top_k(queries, candidates, args.k).write.parquet(args.output)


def pack(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Tokenize the documents and write them as packed training sequences."""
    chunks = packing.split_into_pieces(
        docs, SharedTokenizer.load(spark, args.tokenizer), args.end_id, args.capacity
    )
    packing.assemble_sequences(packing.pack(chunks, args.capacity)).write.parquet(
        args.output
    )


def store_tokens(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Tokenize the documents into binary shards with an index by doc_id."""
    write_token_store(
        docs, SharedTokenizer.load(spark, args.tokenizer), args.end_id, args.output
    )


def count_tokens(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Commit the documents as one batch to the token totals in the output folder."""
    tokenizer = SharedTokenizer.load(spark, args.tokenizer)
    deltas = token_totals.to_insert_deltas(token_totals.count_tokens(docs, tokenizer))
    if args.retract:
        retracted_counts = token_totals.count_tokens(
            spark.read.parquet(args.retract), tokenizer
        )
        deltas = deltas.union(token_totals.to_delete_deltas(retracted_counts))
    token_totals.TokenTotals(spark, args.output).commit(deltas, args.batch_id)


def cluster(spark: SparkSession, embeddings: DataFrame, args: Args) -> None:
    """Cluster a table with vec_id and embedding, and write the tables assignments and clusters."""
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), args.scale).alias("vector")
    )
    if args.start_from:
        centroids = clustering.read_centroids(spark.read.parquet(args.start_from))
        result = clustering.refine_clusters(vectors, centroids, args.rounds)
    else:
        result = clustering.cluster_vectors(
            vectors, args.clusters, args.rounds, args.dimensions, args.seed
        )
    result.assignments.write.parquet(posixpath.join(args.output, "assignments"))
    result.clusters().write.parquet(posixpath.join(args.output, "clusters"))


def assign_clusters(spark: SparkSession, embeddings: DataFrame, args: Args) -> None:
    """Give each vec_id and embedding the nearest of the clusters that the command cluster wrote."""
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), args.scale).alias("vector")
    )
    centroids = clustering.read_centroids(spark.read.parquet(args.clusters))
    clustering.assign_clusters(vectors, centroids).drop("vector").write.parquet(
        args.output
    )


def group_similar(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Give each document its group under an exact Jaccard join of word shingles."""
    settings = jaccard.JoinSettings(args.shingle_words, args.min_percent)
    jaccard.similarity_groups(docs, settings).write.parquet(args.output)


def pair_similar(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Write every link of an exact Jaccard join between different texts as pairs, and the documents as members."""
    result = jaccard.similar_pairs(
        docs, jaccard.JoinSettings(args.shingle_words, args.min_percent)
    )
    for name, table in result._asdict().items():
        table.write.parquet(posixpath.join(args.output, name))


def drop_similar(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Keep one document of each group of an exact Jaccard join."""
    jaccard.drop_similar(
        docs, jaccard.JoinSettings(args.shingle_words, args.min_percent)
    ).write.parquet(args.output)


def fit_importance(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Count the documents and a target corpus once, and write the gains as a model for resample."""
    model = resampling.ImportanceModel.fit(
        docs, spark.read.parquet(args.target), args.buckets
    )
    model.to_table(spark).write.parquet(args.output)


def resample(spark: SparkSession, docs: DataFrame, args: Args) -> None:
    """Draw the documents that resemble a target corpus."""
    model = _fit_importance_model(spark, docs, args)
    resampling.resample(
        docs, model, args.percent, args.min_words, args.seed
    ).write.parquet(args.output)


def _numeric_option(default: int | float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


_JOIN_OPTIONS = {
    "--shingle-words": _numeric_option(
        jaccard.JoinSettings.shingle_words, "words per shingle"
    ),
    "--min-percent": _numeric_option(
        jaccard.JoinSettings.min_percent,
        "least Jaccard similarity of a link, in percent",
    ),
}
_BUCKET_OPTIONS = {
    "--buckets": _numeric_option(
        resampling.BUCKETS, "hash buckets for words and word pairs"
    )
}

_COMMANDS = {
    identify_languages: {
        "--labelled": {
            "help": "documents with a lang to learn from, if not the input itself"
        },
        "--sample-size": _numeric_option(
            language.SAMPLE_SIZE, "most documents to learn from"
        ),
    },
    drop_near_duplicates: {
        "--shingle-words": _numeric_option(simhash.SHINGLE_WORDS, "words per shingle"),
        "--max-distance": _numeric_option(
            simhash.MAX_DISTANCE, "most bits in which linked fingerprints differ"
        ),
    },
    remove_repeats: {
        "--min-length": _numeric_option(
            repeats.MIN_LENGTH, "bytes of the shortest string to remove"
        )
    },
    decontaminate: {
        "--benchmark": {
            "required": True,
            "help": "Parquet table with item_id and text",
        },
        "--window-words": _numeric_option(
            decontamination.WINDOW_WORDS, "words that must match in a row"
        ),
        "--spans": {
            "action": "store_true",
            "help": "keep the rest of a contaminated document",
        },
    },
    redact_secrets: {
        "--samples": {
            "help": "Parquet table with value and is_random; without it they are made from the input"
        },
        "--min-ratio": _numeric_option(
            secrets.MIN_RATIO,
            "least log-likelihood ratio per character of a random token",
        ),
    },
    scan_licenses: {
        "--templates": {
            "help": "folder of <identifier>.txt files to use instead of the common licences"
        },
        "--min-similarity": _numeric_option(
            licenses.MIN_SIMILARITY, "least cosine of a match"
        ),
    },
    nearest: {
        "--queries": {
            "required": True,
            "help": "Parquet table with vec_id and embedding",
        },
        "--k": _numeric_option(10, "results per query"),
        "--scale": _numeric_option(
            256, "factor by which components are multiplied before rounding down"
        ),
    },
    pack: _TOKENIZER_OPTIONS
    | _END_ID_OPTIONS
    | {"--capacity": _numeric_option(packing.CAPACITY, "tokens per sequence")},
    store_tokens: _TOKENIZER_OPTIONS | _END_ID_OPTIONS,
    count_tokens: {
        **_TOKENIZER_OPTIONS,
        "--batch-id": {
            "required": True,
            "help": "a batch that was committed before is skipped",
        },
        "--retract": {
            "help": "Parquet table of deleted documents and of the old versions of revised ones"
        },
    },
    cluster: {
        "--clusters": _numeric_option(
            clustering.DEFAULT_CLUSTERS, "number of centroids"
        ),
        "--rounds": _numeric_option(
            clustering.DEFAULT_ROUNDS, "how often the centroids move"
        ),
        "--dimensions": _numeric_option(
            clustering.DEFAULT_DIMENSIONS, "components per vector"
        ),
        "--scale": _numeric_option(
            64, "factor by which components are multiplied before rounding down"
        ),
        "--seed": _numeric_option(
            clustering.DEFAULT_SEED, "seed of the first centroids"
        ),
        "--start-from": {
            "help": "the table clusters of an earlier run, to go on from its centroids"
        },
    },
    assign_clusters: {
        "--clusters": {
            "required": True,
            "help": "the table clusters that the command cluster wrote",
        },
        "--scale": _numeric_option(64, "the scale that they were made with"),
    },
    group_similar: _JOIN_OPTIONS,
    pair_similar: _JOIN_OPTIONS,
    drop_similar: _JOIN_OPTIONS,
    fit_importance: {
        "--target": {
            "required": True,
            "help": "Parquet table with the text to resemble",
        }
    }
    | _BUCKET_OPTIONS,
    resample: {
        "--target": {"help": "Parquet table with the text to resemble"},
        "--model": {"help": "what fit-importance wrote, instead of a target"},
        "--percent": _numeric_option(
            resampling.PERCENT, "share of the eligible documents to draw"
        ),
        "--min-words": _numeric_option(
            resampling.MIN_WORDS, "fewest words of an eligible document"
        ),
        **_BUCKET_OPTIONS,
        "--seed": _numeric_option(resampling.SEED, "seed of the draw"),
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed. Commands never overwrite existing tables."""
    parser = argparse.ArgumentParser(
        prog="topicmill.llm", description="Prepare a corpus for training on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for run, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("input", help="Parquet table")
        subparser.add_argument("output", help="output folder")
        for flag, option in options.items():
            subparser.add_argument(flag, **option)
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    args.run(spark, spark.read.parquet(args.input), args)
