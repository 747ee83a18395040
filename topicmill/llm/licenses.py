"""Detect the licence of every file in many repositories, using only built-in Spark functions.

Headers and licence files are matched against templates by the cosine similarity of sparse TF-IDF vectors of unigrams
and bigrams. A file that declares no licence inherits from the licence file in its nearest ancestor directory.

Texts are split into segments at line and sentence boundaries. A segment is relevant if enough of its terms are in the
template vocabulary for it to reach the similarity threshold: a fraction of at least the threshold squared. Relevant
segments separated by at most one other segment form a candidate passage (the ``stretch`` column), and every contiguous
run of segments in a passage is a candidate notice. A header shared by many files yields the same passage regardless
of the surrounding code, so it is scored only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.frames import bounded_sample, let, stored
from topicmill.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from topicmill.llm.skew import salted_join
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tasks import repartition_if_needed

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.6
MAX_BROADCAST_TEMPLATE_BYTES = 4 << 20
MAX_TEMPLATE_TERMS = 1_000_000

# Similarity threshold for a notice that covers only a tiny fraction of a licence file.
EXCERPT_SIMILARITY = 0.99

_RESULT = ("license", "license_origin", "license_path", "similarity")
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]+(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?\z"
_TAG = r"(?i)SPDX-Licen[cs]e-Identifier:[ \t(]*+([a-z0-9].*)"
_TAGGED_LICENSE = r"([a-z0-9][a-z0-9.-]*?)(?:-only|-or-later)?[.-]*+(?![a-z0-9.-])"

# A copyright holder's name ends at a line or sentence boundary, or at the start of one of these phrases.
_AFTER_OWNER = "all rights|licensed|released|distributed|available|spdx|permission|redistribution|use of|this "
_OWNER = rf"(?m)copyright +(\(c\)|©|[0-9]{{4}}).*?(?={_AFTER_OWNER}|[.;] |$)"
_SPELLINGS = {"licence": "license", "https:": "http:"}
_UNIT_END = r"\n|(?<=[.!?])[ \t]"
_WORD = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"

# Matches a candidate passage in text with one segment per line, prefixed with + if relevant and - otherwise.
_STRETCH = r"(?m)^\+.*+(?:\n(?:-.*+\n)?+\+.*+)*+"
_BLOCK_UNITS = 128
_SAMPLE_TEXTS = 1_000
_ROUNDING = 1e-9


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, standardise spelling variants and strip copyright holder statements."""
    text = F.lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, _OWNER, "")


def _words(wording: Column) -> Column:
    return F.regexp_extract_all(wording, F.lit(_WORD), 0)


def _extract_terms(words: Column, previous_word: Column) -> Column:
    """Return the unigrams and the bigram ending at each word. ``previous_word`` is null if no word precedes them."""
    preceding = F.array_prepend(words, previous_word)
    bigrams = F.zip_with(
        preceding, words, lambda first, second: F.concat(first, F.lit(" "), second)
    )
    return F.concat(words, F.array_compact(bigrams))


def _extract_all_terms(words: Column) -> Column:
    return let(words, lambda word_array: _extract_terms(word_array, F.lit(None)))


def _to_sql_in_list(terms: DataFrame) -> str:
    """Format the distinct ``term`` values as a SQL IN list, which Spark converts to a hash set.

    Terms contain no quotes, so they need no escaping.
    """
    distinct_terms = collect_bounded(
        terms.select("term").distinct(), "the templates' terms", MAX_TEMPLATE_TERMS
    )
    return "('{}')".format("', '".join(distinct_terms["term"].to_pylist()))


def _with_candidate_passages(
    files: DataFrame, vocabulary: str, filter_terms: str, min_similarity: float
) -> DataFrame:
    """Replace ``text`` with its word count (``n_words``) and candidate passages (``stretches``).

    Only passages that contain a filter term are kept. Each has one segment per line.
    """

    def with_terms(text: Column) -> Column:
        return let(
            _words(text),
            lambda words: F.struct(
                words.alias("words"), _extract_all_terms(words).alias("terms")
            ),
        )

    def build_passage_struct(text: Column) -> Column:
        return F.struct(
            text.alias("text"), _extract_all_terms(_words(text)).alias("terms")
        )

    relevant = f"size(filter(unit.terms, term -> term IN {vocabulary})) >= {min_similarity**2!r}D * size(unit.terms)"
    marked = f"array_join(transform(units, unit -> if({relevant}, '+', '-') || array_join(unit.words, ' ')), '\\n')"
    segments = F.filter(
        F.transform(F.split("text", _UNIT_END), with_terms),
        lambda segment: F.size(segment.words) > 0,
    )
    stretches = F.regexp_extract_all(F.expr(marked), F.lit(_STRETCH), 0)
    candidates = F.expr(
        f"array_distinct(filter(stretches, own -> exists(own.terms, term -> term IN {filter_terms})).text)"
    )
    return (
        files.withColumn("text", _normalise_text(F.col("text")))
        .withColumn("whole", with_terms(F.col("text")))
        .withColumn(
            "units",
            F.when(
                F.expr(f"exists(whole.terms, term -> term IN {filter_terms})"), segments
            ),
        )
        .withColumn("stretches", F.transform(stretches, build_passage_struct))
        .withColumns({"stretches": candidates, "n_words": F.size("whole.words")})
        .drop("text", "whole", "units")
    )


def _notices(stretches: DataFrame, reach: int) -> DataFrame:
    """Generate a candidate notice starting at each segment of each passage.

    ``lines`` holds the words of that segment and of the segments that cover the next ``reach`` words.
    """

    # Exploding copies the row, so split long passages into overlapping blocks first.
    def split_into_blocks(lines: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(lines) - 1, F.lit(_BLOCK_UNITS))
        return F.transform(
            offsets, lambda offset: F.slice(lines, offset + 1, _BLOCK_UNITS + reach)
        )

    def accumulate_line(acc: Column, line: Column) -> Column:
        updated = F.struct(
            (acc.lines + 1).alias("lines"), (acc.words + F.size(line)).alias("words")
        )
        return F.when(acc.words < reach, updated).otherwise(acc)

    tokenized_lines = F.transform(F.split("stretch", "\n"), _words)
    blocks = stretches.select(
        "digest", F.explode(let(tokenized_lines, split_into_blocks)).alias("lines")
    )
    starts = blocks.withColumn(
        "start", F.expr(f"explode(sequence(1, least(size(lines), {_BLOCK_UNITS})))")
    )
    counts = F.aggregate(
        F.slice("lines", F.col("start") + 1, reach),
        F.expr("struct(1 AS lines, 0 AS words)"),
        accumulate_line,
    )
    notices = starts.select(
        "digest", F.slice("lines", F.col("start"), counts.lines).alias("lines")
    )
    return notices.withColumn("notice", F.xxhash64(F.col("lines").cast("string")))


def _build_inverted_index(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return an inverted index of the templates and the IDF for out-of-vocabulary terms.

    The index maps each ``term`` to its ``idf`` and its ``postings`` in the L2-normalised template vectors.
    IDF is computed over the templates, so a file's result does not depend on the other files.
    """
    distinct = templates.select("license", "text").dropna().distinct()
    n_templates, total_bytes = distinct.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    term = F.explode(_extract_all_terms(_words(_normalise_text(F.col("text")))))
    terms = distinct.select(
        "license", F.xxhash64("text").alias("template"), term.alias("term")
    )
    term_frequencies = terms.groupBy(terms.columns).agg(
        F.expr("1 + ln(count(*)) AS tf")
    )
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    norm = F.sqrt(
        F.sum(F.expr("pow(tf * idf, 2)")).over(
            Window.partitionBy("license", "template")
        )
    )
    index = (
        term_frequencies.withColumn(
            "idf", 1 + F.ln((1 + n_templates) / (1 + doc_frequency))
        )
        .withColumn("weight", F.col("tf") * F.col("idf") / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("license", "template", "weight")).alias("postings")
        )
    )
    should_broadcast = (total_bytes or 0) <= MAX_BROADCAST_TEMPLATE_BYTES
    index = stored(index)
    return F.broadcast(index) if should_broadcast else index, 1 + F.ln(
        F.lit(1 + n_templates)
    )


def _select_filter_terms(
    index: DataFrame, files: DataFrame, min_similarity: float
) -> DataFrame:
    """Select terms for prefix filtering: a notice must contain at least one to match any template.

    Cosine similarity is bounded by the norm of the template's weights on the shared terms, so each template can drop
    its most frequent terms as long as their norm stays below ``min_similarity``. The bound holds for any term order,
    so the sample used to estimate frequencies affects only performance, never results.
    """
    sample = repartition_if_needed(
        stored(bounded_sample(files.select("text"), _SAMPLE_TEXTS))
    )
    sample_terms = sample.select(
        F.explode(
            F.array_distinct(_extract_all_terms(_words(_normalise_text(F.col("text")))))
        ).alias("term")
    )
    frequency_window = Window.partitionBy("license", "template").orderBy(
        F.desc("count"), F.length("term"), "term"
    )
    return (
        sample_terms.join(index, "term", "left_semi")
        .groupBy("term")
        .count()
        .unionByName(index, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.max("count").alias("count"),
            F.first("postings", ignorenulls=True).alias("postings"),
        )
        .select("term", "count", F.inline("postings"))
        .withColumn("ceiling", F.sqrt(F.sum(F.pow("weight", 2)).over(frequency_window)))
        .filter(F.col("ceiling") >= min_similarity - _ROUNDING)
    )


def _best_matches(
    notices: DataFrame, index: DataFrame, unseen_idf: Column, min_similarity: float
) -> DataFrame:
    """Return the ``similarity`` and ``words`` of the best-scoring prefix of ``lines`` per ``digest`` and ``license``.

    Norms and dot products are running sums of each line's contribution, so a notice's words are counted only once.
    """

    def tf_idf(count: Column) -> Column:
        return F.when(
            count > 0, (1 + F.ln(count)) * F.coalesce("idf", unseen_idf)
        ).otherwise(0.0)

    def running_sum(column: Column | str, *keys: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy("digest", "notice", *keys).orderBy("line")
        )

    terms = F.transform(
        "lines",
        lambda words, i: _extract_terms(
            words, F.try_element_at(F.get("lines", i - 1), F.lit(-1))
        ),
    )
    after = tf_idf(F.col("total"))
    before = tf_idf(F.col("total") - F.col("count"))
    words = running_sum(F.when(~F.col("term").contains(" "), F.col("count")))
    n_partitions = int(notices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        notices.repartition(n_partitions, "digest", "notice")
        .dropDuplicates(["digest", "notice"])
        .select("digest", "notice", F.posexplode(terms).alias("line", "terms"))
        .select("digest", "notice", "line", F.explode("terms").alias("term"))
        .groupBy("digest", "notice", "line", "term")
        .count()
        .withColumn("total", running_sum("count", "term"))
        .join(index, "term", "left")
        .withColumns(
            {
                "gain": after - before,
                "norm": F.sqrt(running_sum(after * after - before * before)),
                "words": words,
            }
        )
        .select(
            "digest", "notice", "line", "gain", "norm", "words", F.inline("postings")
        )
        .groupBy("digest", "notice", "license", "template", "line")
        .agg(
            F.expr("sum(gain * weight) AS product"),
            F.expr("max(norm) AS norm"),
            F.expr("max(words) AS words"),
        )
        .withColumn(
            "similarity",
            F.round(running_sum("product", "license", "template") / F.col("norm"), 9),
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("digest", "license")
        .agg(F.expr("max(struct(similarity, words)) AS best"))
        .select("digest", "license", "best.*")
    )


def _select_file_matches(
    passages: DataFrame, matches: DataFrame, min_similarity: float
) -> DataFrame:
    """Select the best ``match`` per ``file`` that agrees with its SPDX tag and covers enough of the file."""
    by_passage = matches.groupBy("digest").agg(
        F.expr("collect_list(struct(license, similarity, words)) AS matches")
    )
    uncovered_ratio = F.when(
        F.col("is_license_file"), 1 - F.col("words") / F.col("n_words")
    ).otherwise(0)
    precedence = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
        -F.col("words"),
        "license",
    )
    return (
        salted_join(passages, stored(by_passage), "digest", by="file")
        .select("file", "is_license_file", "n_words", "tagged", F.inline("matches"))
        .filter(
            "size(tagged) = 0 OR array_contains(tagged, regexp_replace(lower(license), '-(only|or-later)$', ''))"
        )
        .filter(
            F.col("similarity")
            >= min_similarity
            + uncovered_ratio * max(EXCERPT_SIMILARITY - min_similarity, 0)
        )
        .groupBy("file")
        .agg(F.min_by(F.struct("license", "similarity"), precedence).alias("match"))
    )


def _lookup(directories: DataFrame) -> DataFrame:
    """Materialize a lookup table and hint a sort-merge join.

    Paths compress so well that Spark could otherwise underestimate the table's size and broadcast it.
    """
    return stored(directories).hint("merge")


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Return the declaration (``declares``) of the nearest licence file in or above each ``directory``, if any."""
    precedence = F.expr(
        "struct(own.similarity IS NULL, -own.similarity, own.path, own.license)"
    )
    license_files_by_dir = files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    ancestors = (
        stored(files.select("directory").distinct())
        .withColumn("depth", F.expr("explode(sequence(0, size(directory.parts)))"))
        .withColumn(
            "ancestor",
            F.expr("struct(directory.repo, slice(directory.parts, 1, depth) AS parts)"),
        )
    )
    declarations = _lookup(
        license_files_by_dir.agg(F.min_by("own", precedence).alias("declares"))
    )
    ancestor_licenses = salted_join(ancestors, declarations, "ancestor", by="directory")
    return _lookup(
        ancestor_licenses.groupBy("directory").agg(
            F.max_by("declares", "depth").alias("declares")
        )
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return every row of ``files`` (``repo``, ``path``, ``text``) with its text replaced by its detected licence.

    The new columns overwrite any with the same names. They are ``license``, ``license_origin`` ('header',
    'license_file' or 'inherited'), and the ``license_path`` and ``similarity`` of the declaring file; all are null
    if no licence applies. A bare "all rights reserved" notice is used only if no licence matches. Ties are broken
    by the longest notice, then by identifier, and among a directory's licence files by path.

    A file with an SPDX tag can only match a licence named in its first tag. In a licence file, the threshold rises
    towards ``EXCERPT_SIMILARITY`` as the notice covers less of the file, because licences quote and resemble each
    other. If nothing matches, both kinds of file declare ``UNRECOGNISED``, which overrides any inherited licence.

    Null and empty texts declare nothing. Very long texts are processed in full, in linear time. A null ``repo`` is
    treated as a separate repository, and a null ``path`` as a file in the repository root. Duplicate rows are
    preserved, and empty input returns no rows. Only candidate passages are shuffled, never full texts. Each distinct
    passage and directory is resolved once, then joined back with a salted join.
    """
    templates = common_templates(files.sparkSession) if templates is None else templates
    text, (index, unseen_idf) = F.col("text"), _build_inverted_index(templates)
    max_template_words = (
        templates.dropna(subset=["license", "text"])
        .agg(F.max(F.size(_words(text))))
        .first()[0]
        or 0
    )
    dir_parts = F.array_remove(
        F.regexp_extract_all(F.ifnull("path", F.lit("")), F.lit("([^/]++)/")), "."
    )
    spdx_tag = F.lower(
        F.regexp_extract(F.when(text.contains("SPDX"), text).otherwise(""), _TAG, 1)
    )
    payload = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in files.drop("text", *_RESULT).columns
    ]
    with_metadata = repartition_if_needed(files).select(
        F.struct(payload).alias("payload"),
        "path",
        F.struct("repo", dir_parts.alias("parts")).alias("directory"),
        F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False)).alias(
            "is_license_file"
        ),
        F.regexp_extract_all(spdx_tag, F.lit(_TAGGED_LICENSE)).alias("tagged"),
        "text",
    )
    with_passages = _with_candidate_passages(
        with_metadata,
        _to_sql_in_list(index),
        _to_sql_in_list(_select_filter_terms(index, files, min_similarity)),
        min_similarity,
    )
    scanned = stored(with_passages.withColumn("file", F.monotonically_increasing_id()))

    passages = scanned.select(
        "file",
        "is_license_file",
        "n_words",
        "tagged",
        F.explode("stretches").alias("stretch"),
    )
    passages = passages.withColumn("digest", F.sha2("stretch", 256))
    notices = _notices(
        passages.select("digest", "stretch").distinct(), max_template_words
    )
    file_matches = _select_file_matches(
        passages.drop("stretch"),
        _best_matches(notices, index, unseen_idf, min_similarity),
        min_similarity,
    )
    declaration = f"struct(coalesce(match.license, '{UNRECOGNISED}') AS license, path, match.similarity)"
    has_declaration = "match IS NOT NULL OR is_license_file OR size(tagged) > 0"
    classified = stored(
        scanned.join(file_matches, "file", "left").selectExpr(
            "file",
            "payload",
            "directory",
            "is_license_file",
            f"if({has_declaration}, {declaration}, NULL) AS own",
        )
    )

    resolved = salted_join(
        classified,
        _resolve_directory_licenses(classified),
        "directory",
        by="file",
        how="left",
    )
    return resolved.withColumn("ruling", F.coalesce("own", "declares")).selectExpr(
        "payload.*",
        "ruling.license",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN declares IS NOT NULL THEN 'inherited' END AS license_origin""",
        "ruling.path AS license_path",
        "ruling.similarity",
    )
