"""Language identification using a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length 1 to 4 that two texts share,
normalised by the geometric mean of their individual counts. Kernel ridge regression learns a one-vs-rest score
per language as a linear combination of kernel values against a few landmark texts (the Nystroem approximation).
"""

import unicodedata
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.batches import iter_batch_slices
from topicmill.llm.frames import draw, stored, with_struct_fields
from topicmill.operators.columns import unique_column_name
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tasks import repartition_if_needed, sum_vectors

UNDETERMINED = "und"
SAMPLE_SIZE = 8_000
LANDMARKS = 512
RIDGE = 0.01
MIN_SCORE = 0.2
MAX_LANGUAGES = 2_000

_LETTER = r"\p{L}"
_LONGEST_GRAM = 4
_GRAM_BITS = 20
_MIX = np.uint32(0x9E3779B1)
_BATCH_BYTES = 128 << 10
_BATCH_ROWS = 128
_STRETCH = 2 * _BATCH_BYTES
_GRAMS_AT_ONCE = 4096
_JITTER = 1e-4
_EXCERPT_CHARACTERS = range(6, 80)


def _normalise_code_point(point: int) -> int:
    """Lowercase letters and combining marks, and map any other code point to a space."""
    return (
        ord(chr(point).lower()[0])
        if unicodedata.category(chr(point))[0] in "LM"
        else ord(" ")
    )


def _encode_ngram_keys(code_points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Encode each text's distinct n-grams as integers, with the row index in the high bits and the hash in the low."""
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(min(_LONGEST_GRAM, len(code_points))):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _MIX
        start_rows = rows[: len(hashes)]
        keys.append(
            (start_rows | hashes >> (32 - _GRAM_BITS))[start_rows == rows[offset:]]
        )
    keys = np.sort(np.concatenate(keys))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _compute_spectra(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram hash) pairs of the texts as two parallel arrays."""
    padded = [
        f" {raw.decode(errors='replace')} "
        for raw in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(padded), dtype=np.uint32), list(map(len, padded)))
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalisation_table = np.zeros(alphabet[-1] + 1, np.uint32)
    normalisation_table[alphabet] = list(map(_normalise_code_point, alphabet.tolist()))
    code_points = normalisation_table.take(code_points)
    keep_mask = np.append(
        True,
        (code_points[1:] != ord(" "))
        | (code_points[:-1] != ord(" "))
        | (rows[1:] != rows[:-1]),
    )
    code_points, rows = code_points[keep_mask], rows[keep_mask] << _GRAM_BITS
    chunks = [
        slice(start, start + _STRETCH + _LONGEST_GRAM - 1)
        for start in range(0, len(code_points), _STRETCH)
    ]
    keys = reduce(
        np.union1d,
        (_encode_ngram_keys(code_points[chunk], rows[chunk]) for chunk in chunks),
    ).astype(np.int64)
    return keys >> _GRAM_BITS, keys & ((1 << _GRAM_BITS) - 1)


def _iter_spectrum_products(
    texts: pa.Array,
    ngrams: np.ndarray,
    get_matrix_rows: Callable[[np.ndarray], np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield, per batch, the texts' L2-normalised presence vectors times a matrix with one row per entry of ``ngrams``.

    ``get_matrix_rows`` returns the requested rows of that matrix. Rows for n-grams absent from a batch are not read.
    """
    ngram_to_row = np.full(1 << _GRAM_BITS, len(ngrams), np.int32)
    ngram_to_row[ngrams] = np.arange(len(ngrams))
    for batch in iter_batch_slices(texts, _BATCH_BYTES, _BATCH_ROWS):
        text_rows, hashes = _compute_spectra(texts[batch])
        ngram_counts = np.bincount(text_rows)
        matrix_rows = ngram_to_row.take(hashes)
        active_rows = np.flatnonzero(
            np.bincount(matrix_rows, minlength=len(ngrams) + 1)[:-1]
        )
        row_to_column = np.full(len(ngrams) + 1, len(active_rows))
        row_to_column[active_rows] = np.arange(len(active_rows))
        presence = np.zeros((len(ngram_counts), len(active_rows) + 1), np.float32)
        presence[text_rows, row_to_column.take(matrix_rows)] = 1
        yield presence[:, :-1] @ get_matrix_rows(active_rows) / np.sqrt(ngram_counts)[
            :, None
        ]


def _packed_spectra(texts: pa.Array) -> pa.Array:
    """Encode all n-grams of each text as a compressed bitset whose size is bounded regardless of text length."""
    packed = []
    for i in range(len(texts)):
        presence = np.zeros(1 << _GRAM_BITS, bool)
        presence[_compute_spectra(texts[i : i + 1])[1]] = True
        packed.append(zlib.compress(np.packbits(presence), 1))
    return pa.array(packed, pa.binary())


def _index_landmarks(
    spectra: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the landmarks' n-grams, a bitset of the landmarks containing each n-gram, and the landmarks' norms."""

    def decompress_spectrum(spectrum: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(spectrum), np.uint8)

    ngrams = np.flatnonzero(
        np.unpackbits(reduce(np.bitwise_or, map(decompress_spectrum, spectra)))
    )
    landmark_bitsets = np.zeros((-(-len(spectra) // 8), len(ngrams)), np.uint8)
    ngram_counts = []
    for landmark, spectrum in enumerate(spectra):
        presence = np.unpackbits(decompress_spectrum(spectrum))[ngrams]
        landmark_bitsets[landmark // 8] |= presence << 7 - landmark % 8
        ngram_counts.append(np.count_nonzero(presence))
    return ngrams, np.ascontiguousarray(landmark_bitsets.T), np.sqrt(ngram_counts)


def _compute_kernels(
    texts: pa.Array, ngrams: np.ndarray, landmark_bitsets: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    def get_matrix_rows(row_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            landmark_bitsets[row_indices], axis=1, count=len(norms)
        ).astype(np.float32)

    return (
        np.vstack(list(_iter_spectrum_products(texts, ngrams, get_matrix_rows))) / norms
    )


def string_kernel(texts: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel matrix between the texts and the landmarks."""
    return _compute_kernels(
        texts, *_index_landmarks(_packed_spectra(landmarks).to_pylist())
    )


def _examples(
    labelled: DataFrame, census: dict[str, list], sample_size: int
) -> DataFrame:
    """Sample an equal quota of distinct texts per language, each in full and as a short excerpt, ranked by ``place``.

    The excerpts train the model to score short texts confidently too. The row with a language's minimum ``draw``
    is always sampled, so the language has an example even if all its rows are identical.
    """
    quota = max(1, sample_size // len(census["lang"]))
    fractions = [
        max((1.25 * quota + 32) / count, min_draw)
        for count, min_draw in zip(census["count"], census["least"])
    ]
    fraction = F.map_from_arrays(F.lit(census["lang"]), F.lit(fractions))[F.col("lang")]
    candidates = (
        labelled.filter(F.col("draw") <= fraction).select("lang", "text").distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    excerpt_length = _EXCERPT_CHARACTERS.start + F.floor(
        draw("text", "lang") ** 2 * len(_EXCERPT_CHARACTERS)
    )
    excerpt_start = 1 + F.floor(
        draw("lang", "text") * F.greatest(F.length("text") - excerpt_length, F.lit(0))
    )
    variants = F.array(
        "text", F.substr("text", excerpt_start.cast("int"), excerpt_length.cast("int"))
    )
    sample = candidates.withColumn("place", rank).filter(F.col("place") <= quota)
    return stored(sample.select("lang", "place", F.explode(variants).alias("text")))


def _landmark_spectra(examples: DataFrame, count: int) -> list[bytes]:
    """Collect the spectra of the first ``count`` examples, round-robin by language. Texts stay on the executors."""
    keyed_examples = examples.withColumn(
        "turn", F.expr("struct(place, lang, xxhash64(text) AS version)")
    )
    cutoff = (
        keyed_examples.select("turn")
        .orderBy("turn")
        .limit(count)
        .agg(F.max("turn"))
        .scalar()
    )
    spectrum = F.arrow_udf(_packed_spectra, "binary")("text").alias("spectrum")
    return [
        spectrum
        for _, spectrum in sorted(
            keyed_examples.filter(F.col("turn") <= cutoff)
            .select("turn", spectrum)
            .collect()
        )
    ]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier with one weight per landmark n-gram and language.

    Computing kernel values against the landmarks and then scores would take two matrix multiplications. ``weights``
    is the precomputed product of the landmark matrix and the coefficients, so scoring takes only one.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        landmarks: int = LANDMARKS,
        ridge: float = RIDGE,
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageModel":
        """Train on at most ``sample_size`` rows that have a non-null ``lang`` and a letter in their ``text``.

        ``doc_id`` is only used for sampling. If no rows qualify, the model is empty. The sample size and landmark
        count are increased if needed so that both cover every language. A text of any length can be a landmark.
        The model holds up to a million weights per language, so exceeding ``max_languages`` raises ``ValueError``.
        """
        valid_docs = docs.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
        labelled = valid_docs.select(
            "lang", "text", draw("doc_id", "text").alias("draw")
        )
        stats_df = labelled.groupBy("lang").agg(
            F.count("*").alias("count"), F.min("draw").alias("least")
        )
        language_stats = (
            collect_bounded(
                stats_df, "the languages (see max_languages)", max_languages
            )
            .sort_by("lang")
            .to_pydict()
        )
        if not language_stats["lang"]:
            return cls(
                (UNDETERMINED,), np.empty(0, np.int64), np.empty((0, 1), np.float32)
            )
        languages = language_stats["lang"]
        examples = _examples(labelled, language_stats, sample_size)

        spectra = _landmark_spectra(examples, max(landmarks, 2 * len(languages)))
        ngrams, landmark_bitsets, norms = index = _index_landmarks(spectra)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        n_landmarks = len(norms)

        def iter_presence_blocks() -> Iterator[np.ndarray]:
            for block in np.array_split(
                landmark_bitsets, 1 + len(ngrams) // _GRAMS_AT_ONCE
            ):
                yield np.unpackbits(block, axis=1, count=n_landmarks).astype(np.float32)

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            kernels = _compute_kernels(batch["text"], *broadcast_index.value)
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            return (kernels.T @ np.hstack([kernels, targets])).ravel()

        sums = sum_vectors(
            repartition_if_needed(examples),
            compute_normal_equations,
            n_landmarks * (n_landmarks + len(languages)),
        ).reshape(n_landmarks, -1)
        landmark_kernel = sum(
            presence.T @ presence for presence in iter_presence_blocks()
        ) / np.outer(norms, norms)
        regularised = sums[:, :n_landmarks] + ridge * (
            landmark_kernel + _JITTER * np.eye(n_landmarks)
        )
        coefficients = (
            np.linalg.solve(regularised, sums[:, n_landmarks:]) / norms[:, None]
        ).astype(np.float32)
        return cls(
            tuple(languages),
            ngrams,
            np.vstack([presence @ coefficients for presence in iter_presence_blocks()]),
        )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.grams, model.weights)
    )
    labels = [*model.languages, UNDETERMINED]

    def identify(texts: pa.Array) -> pa.Array:
        ngrams, weights = broadcast_model.value
        class_scores = np.vstack(
            list(
                _iter_spectrum_products(
                    texts, ngrams, lambda row_indices: weights[row_indices]
                )
            )
        )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = pa.array(labels).take(
            np.where(has_letter, class_scores.argmax(axis=1), len(labels) - 1)
        )
        scores = np.where(has_letter, class_scores.max(axis=1).clip(0, 1), 0.0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on the result.
    return F.arrow_udf(identify, "lang_pred string, score double").asNondeterministic()(
        "text"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of each row's full text, and its ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` and 0, as does every text if the model is empty.
    Ties go to the first language in code point order. Existing columns with the same names are replaced.
    The corpus is not shuffled.
    """
    return with_struct_fields(
        repartition_if_needed(docs), _prediction_column(docs, model)
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows where ``identify_languages`` finds a known language scoring at least ``min_score``.

    An empty model cannot score texts, so it keeps every row whose text contains a letter.
    """
    if not len(model.grams):
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction_col = unique_column_name(docs, "verdict")
    is_identified = (F.col(prediction_col).lang_pred != UNDETERMINED) & (
        F.col(prediction_col).score >= min_score
    )
    return (
        repartition_if_needed(docs)
        .withColumn(prediction_col, _prediction_column(docs, model))
        .filter(is_identified)
        .drop(prediction_col)
    )
