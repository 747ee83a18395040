"""Finding and redacting secrets, with built-in functions only.

Fixed patterns find the well-known shapes. Beyond those, two character Markov chains, one of random strings and
one of ordinary words, numbers and identifiers, judge every long token by the ratio of its likelihoods: first part by
part, and then each long run of the parts that are not plainly ordinary.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.frames import bounded_sample, let, stored
from topicmill.operators.tasks import repartition_if_needed

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"
SAMPLE_DOCUMENTS = 1_000
SAMPLE_WORDS = 40

# The least log-likelihood ratio, in nats per character, of a token that is taken for random.
MIN_RATIO = 0.5

# A credential's name with its value, an access key id, and a hexadecimal key.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_KEY = r"[0-9a-f]{16,}"

_SEPARATORS = "+/_=-"
_ALPHABET = string.ascii_letters + string.digits + _SEPARATORS
_TOKEN = r"[A-Za-z0-9][A-Za-z0-9+/_-]{15,}={0,2}"
_PART = r"[^A-Za-z0-9]*+[A-Za-z0-9]*+"
_SMOOTHING = 0.5
_CHUNK = 256

# A part of a token is plainly ordinary below this log-likelihood ratio, in nats, or in the shape of a short word.
_NON_SECRET_PART_THRESHOLD = -1.5
_SHORT_WORD = r"\A[^A-Za-z0-9]*+[A-Z]?[a-z]{4,14}\z"

# A UUID is random, but names a thing rather than unlocking it.
_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_UUID_LENGTH = 36

# How dates and times are commonly written in names and addresses.
_TIME_FORMATS = [
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyyMMdd_HHmmss",
    "yyyy-MM-dd'T'HH-mm-ss",
    "yyyyMMdd'T'HHmmss'Z'",
]

# Words that identifiers are commonly made of.
_PROGRAMMING_WORDS = """
abstract access account adapter add all api app args array async auth base batch block body box buffer build byte
cache callback change check child class click client close code column command config connection context copy count
create current data date debug default delete dialog dir display document element empty end engine entry equal error
event exception execute export factory field file filter find first flag format frame from function get graph group
handler hash header helper host http id image impl index info init input instance item java job json key label last
layout length level lib limit line link list load local lock log main make manager map max message method min model
module name network new next node null number object offset open option order output package page param parse path
policy pool port process project property provider proxy public query queue read record ref remove request resource
response result row run save schema security select server service session set size source sql src start state status
stream string sync system table task test text thread time to type update url user util value version view widget
window with worker write xml zone
"""


def _char_bigram_ids(value: Column) -> Column:
    """The numbers of a string's pairs of consecutive characters, leaving out those outside the alphabet."""

    def pairs(codes: Column) -> Column:
        following = F.slice(codes, 2, F.size(codes))
        return F.array_compact(
            F.zip_with(
                codes, following, lambda first, second: first * len(_ALPHABET) + second
            )
        )

    return let(
        F.transform(
            F.split(value, ""),
            lambda one: F.nullifzero(F.position(one, F.lit(_ALPHABET))) - 1,
        ),
        pairs,
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


@dataclass(frozen=True)
class SecretModel:
    """For each pair of characters, the log of how much likelier the second follows the first in a random string."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "SecretModel":
        """Count both chains over all samples (``value``, ``is_random``); rows with a null in either are ignored.

        One count per chain and pair of characters is collected. Without samples, nothing looks random.
        """
        pairs = samples.filter("is_random IS NOT NULL").select(
            "is_random", F.explode(_char_bigram_ids(F.col("value")))
        )
        counts = Counter()
        totals = Counter()
        size = len(_ALPHABET)
        for is_random, pair, count in pairs.groupBy(pairs.columns).count().collect():
            counts[is_random, pair] = count
            totals[is_random, pair // size] += count

        def chance(is_random: bool, pair: int) -> float:
            return (counts[is_random, pair] + _SMOOTHING) / (
                totals[is_random, pair // size] + _SMOOTHING * size
            )

        return cls(
            tuple(
                round(math.log(chance(True, pair) / chance(False, pair)), 3)
                for pair in range(size * size)
            )
        )

    def _pair_ratios(self, value: Column) -> Column:
        table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return let(
            table,
            lambda listed: F.transform(
                _char_bigram_ids(value), lambda pair: listed[pair]
            ),
        )

    def ratio(self, value: Column) -> Column:
        """A string's mean log-likelihood ratio per pair of characters; null if it has no pair."""
        return let(
            self._pair_ratios(value),
            lambda ratios: F.try_divide(_total(ratios), F.size(ratios)),
        )

    def keys_in(self, token: Column, min_ratio: float) -> Column:
        """The places in a token of the long runs of its parts that reach ``min_ratio`` and hold no ordinary part."""

        def unless_ordinary(part: Column) -> Column:
            ordinary = (
                _total(self._pair_ratios(F.ltrim(part, F.lit(f"{_SEPARATORS} "))))
                < _NON_SECRET_PART_THRESHOLD
            )
            return F.when(
                part.rlike(_SHORT_WORD) | ordinary, F.repeat(F.lit(" "), F.length(part))
            ).otherwise(part)

        parts = F.regexp_extract_all(
            F.regexp_replace(token, _UUID, " " * _UUID_LENGTH), F.lit(_PART), 0
        )
        return let(
            F.array_join(F.transform(F.array_remove(parts, ""), unless_ordinary), ""),
            lambda rest: _find_secret_spans(
                rest,
                _TOKEN,
                lambda run: _full_match_span(run, self.ratio(run) >= min_ratio),
            ),
        )


def _random_choice(options: Column, *seed: Column | str) -> Column:
    return let(
        options, lambda listed: listed[F.pmod(F.xxhash64(*seed), F.size(listed))]
    )


def bootstrap_samples(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_words: int = SAMPLE_WORDS,
) -> DataFrame:
    """Labelled samples for a corpus that has none, from ``max_words`` random words of each of ``max_documents`` texts.

    Ordinary samples are dates and numbers, and join the corpus's own words and common programming words in the
    usual styles of identifiers. Random ones are SHA-256 digests in the usual encodings of keys.
    """
    texts = repartition_if_needed(
        stored(bounded_sample(docs.select("doc_id", "text"), max_documents))
    )
    words = F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z][a-z]+"), 0))
    shuffled = F.array_sort(
        F.transform(
            words, lambda word: F.struct(F.xxhash64("doc_id", word), word.alias("word"))
        )
    )
    seeds = texts.select(
        "doc_id", F.explode(F.slice(shuffled.word, 1, max_words)).alias("word")
    )
    seeds = seeds.withColumn("digest", F.sha2(F.concat_ws(":", "doc_id", "word"), 256))

    terms = [
        _random_choice(
            F.split(F.lit(_PROGRAMMING_WORDS.strip()), r"\s"), "digest", F.lit(place)
        )
        for place in range(3)
    ]
    seeds = seeds.withColumns(
        {"phrase": F.concat_ws(" ", *terms), "encoded": F.base64(F.unhex("digest"))}
    )
    joined = {mark: F.translate("phrase", " ", mark) for mark in ("", "_", "-", "/")}
    capitalised = F.translate(F.initcap("phrase"), " ", "")
    number = F.pmod(F.xxhash64("digest"), F.lit(2100))
    identifier = F.array(
        *joined.values(),
        capitalised,
        F.concat(F.lower("word"), capitalised),
        F.upper(F.concat_ws("_", joined["_"], "word")),
        F.concat_ws("/", "word", joined["-"], number),
        F.concat_ws("_", joined["_"], number),
        F.concat(
            "word", F.repeat(_random_choice(F.lit(["_", "-", "/", "+"]), "word"), 8)
        ),
    )
    plain = F.translate("encoded", "+/=", "")
    url_safe = F.translate("encoded", "+/=", "-_")
    key = F.array(
        "digest",
        F.upper("digest"),
        "encoded",
        url_safe,
        plain,
        F.upper(plain),
        F.lower(plain),
    )
    serial = F.pmod(F.xxhash64("encoded"), F.lit(10**13))
    moment = F.timestamp_add(
        "SECOND", serial % 2**31, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    figures = F.array(
        *(F.date_format(moment, layout) for layout in _TIME_FORMATS),
        *[serial.cast("string")] * 3,
    )
    ordinary = [
        F.col("word"),
        _random_choice(identifier, "digest"),
        _random_choice(figures, "digest"),
    ]
    samples = [
        *((value, False) for value in ordinary),
        (_random_choice(key, "digest"), True),
    ]
    labelled = [
        F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))
        for value, is_random in samples
    ]
    return seeds.select(F.inline(F.array(labelled)))


def _exclusive_scan(values: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """For each of a non-empty list of numbers, the fold of 0 and all numbers before it.

    Appending to an array copies it, so a long list is folded in chunks.
    """

    def before_each(numbers: Column, first: Column) -> Column:
        extended = F.aggregate(
            numbers,
            F.array(first),
            lambda done, value: F.array_append(
                done, fold(F.element_at(done, -1), value)
            ),
        )
        return let(extended, lambda done: F.slice(done, 1, F.size(done) - 1))

    def over_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(
                chunk, F.lit(0), lambda done, value: fold(done, value)
            ),
        )
        return F.flatten(F.zip_with(chunks, before_each(totals, F.lit(0)), before_each))

    def chunks_of(numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CHUNK))
        return F.transform(firsts, lambda first: F.slice(numbers, first, _CHUNK))

    return let(let(values, chunks_of), over_chunks)


def _place(start: Column, end: Column, value_start: Column) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), value_start.alias("value_start")
    )


def _full_match_span(
    match: Column, is_secret: Column | bool = True, value_start: Column | int = 0
) -> Column:
    """The place of a whole match within itself if it is a secret, and otherwise none."""
    return F.when(
        F.lit(is_secret), F.array(_place(F.lit(0), F.length(match), F.lit(value_start)))
    ).otherwise(F.array())


def _find_secret_spans(
    text: Column, pattern: str, places_in: Callable[[Column], Column]
) -> Column:
    """Where in a text the secrets lie that ``places_in`` finds within each of the pattern's leftmost matches.

    A match's own place follows from the lengths of the matches and of the gaps between them.
    """

    def shifted(places: Column, by: Column) -> Column:
        return F.transform(
            places,
            lambda own: _place(own.start + by, own.end + by, own.value_start + by),
        )

    def located(matches: Column, found: Column) -> Column:
        # Each step leads from the start of one match to that of the next.
        steps = F.zip_with(
            F.array_prepend(matches, ""),
            F.split(text, pattern),
            lambda a, b: F.length(a) + F.length(b),
        )
        starts = F.slice(_exclusive_scan(steps, operator.add), 2, F.size(matches))
        return F.when(
            F.size(F.flatten(found)) > 0, F.flatten(F.zip_with(found, starts, shifted))
        ).otherwise(F.array())

    def of_matches(matches: Column) -> Column:
        return let(
            F.transform(matches, lambda match: places_in(match)),
            lambda found: located(matches, found),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), of_matches)


def secret_spans(
    text: Column, model: SecretModel, min_ratio: float = MIN_RATIO
) -> Column:
    """The ``kind``, ``start`` and exclusive ``end``, in code points, of every secret in a whole text.

    Spans are sorted by start and then in the order of ``KINDS``; those of different kinds may overlap.
    An assignment's span begins with its name, and ``value_start`` is where the secret itself does. The span of a
    random key leaves out the ordinary parts around it, as in the path of a URL. A null or empty text has no spans.
    """

    def assignment(match: Column) -> Column:
        value_length = F.length(F.regexp_extract(match, _ASSIGNMENT, 2))
        return _full_match_span(
            match, value_length >= _MIN_ASSIGNED_LENGTH, F.length(match) - value_length
        )

    def of_kind(
        kind: str, pattern: str, places_in: Callable[[Column], Column]
    ) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(
            _find_secret_spans(text, pattern, places_in),
            lambda own: F.struct(own.start, number, own.alias("own")),
        )

    def named(span: Column) -> Column:
        fields = (
            span.own[name].alias(name) for name in ("start", "end", "value_start")
        )
        return F.struct(F.lit(list(KINDS))[span.kind].alias("kind"), *fields)

    found = F.concat(
        of_kind(ASSIGN, _ASSIGNMENT, assignment),
        of_kind(ACCESS, _ACCESS_KEY, _full_match_span),
        of_kind(HEX, _HEX_KEY, _full_match_span),
        of_kind(RANDOM, _TOKEN, lambda token: model.keys_in(token, min_ratio)),
    )
    return F.transform(F.array_sort(found), named)


def find_secrets(
    docs: DataFrame, model: SecretModel, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Add to every row its ``secret_spans``, in place of any column of that name.

    Each row is judged on its own, repeated or not, and on its whole text. An empty table gives no rows.
    """
    return repartition_if_needed(docs).withColumn(
        "secret_spans", secret_spans(F.col("text"), model, min_ratio)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_ratio: float = MIN_RATIO,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Every row, with one placeholder in its ``text`` for each group of overlapping secrets. Null stays null.

    An assignment keeps its name. All other columns stay as they are.
    """

    def value_of(span: Column) -> Column:
        return F.struct(span.value_start.alias("start"), span.end.alias("end"))

    def lead_in(span: Column, reached: Column) -> Column:
        between = F.substr("text", reached + 1, span.start - reached)
        return F.when(span.start >= reached, F.concat(between, F.lit(placeholder)))

    def redacted(spans: Column) -> Column:
        parts = F.zip_with(spans, _exclusive_scan(spans.end, F.greatest), lead_in)
        rewritten = F.concat(
            F.array_join(parts, ""), F.substr("text", F.array_max(spans.end) + 1)
        )
        return F.when(F.size(spans) > 0, rewritten).otherwise(F.col("text"))

    values = F.array_sort(
        F.transform(secret_spans(F.col("text"), model, min_ratio), value_of)
    )
    return repartition_if_needed(docs).withColumn("text", let(values, redacted))
