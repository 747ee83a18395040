"""Test the token queries against a reference tokenizer that processes one text at a time."""

from collections import Counter, defaultdict

from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows, table
from topicmill.queries import tokens


def map_headlines(data_dir, *functions):
    rows = table(data_dir, "headlines")
    return [
        (
            row["row_no"],
            *(None if row["text"] is None else f(row["text"]) for f in functions),
        )
        for row in rows
    ]


def map_headlines_by_label(data_dir, function) -> dict[str, list]:
    groups = defaultdict(list)
    for row in brute_force.usable_headlines(data_dir):
        groups[row["label"]].append(function(row["text"]))
    return groups


def test_dictionary_segment(spark, data_dir):
    expected = map_headlines(data_dir, brute_force.text_model(data_dir).segment)
    assert_rows_equal(tokens.dictionary_segment(spark, data_dir), expected)


def test_tokenize(spark, data_dir):
    assert_rows_equal(
        tokens.tokenize(spark, data_dir),
        map_headlines(data_dir, brute_force.text_model(data_dir).tokens),
    )


def test_token_ids(spark, data_dir):
    assert_rows_equal(
        tokens.token_ids(spark, data_dir),
        map_headlines(data_dir, brute_force.text_model(data_dir).token_ids),
    )


def test_tokenize_uncased(spark, data_dir):
    model = brute_force.text_model(data_dir)
    lower = brute_force.lowercase
    expected = map_headlines(
        data_dir,
        lambda text: model.tokens(lower(text)),
        lambda text: model.token_ids(lower(text)),
    )
    assert_rows_equal(tokens.tokenize_uncased(spark, data_dir), expected)


def test_frame_and_pad(spark, data_dir):
    model = brute_force.text_model(data_dir)
    expected = [
        (row["row_no"], *model.framed(row["text"]))
        for row in brute_force.headlines_with_text(data_dir)
    ]
    assert_rows_equal(tokens.frame_and_pad(spark, data_dir), expected)


def test_encoded_batches(spark, data_dir):
    model = brute_force.text_model(data_dir)
    valid_rows = brute_force.usable_headlines(data_dir)
    labels = brute_force.sort_labels_by_count_desc(
        Counter(row["label"] for row in valid_rows)
    )
    rows = [
        (row["row_no"], labels.index(row["label"]), *model.framed(row["text"]))
        for row in valid_rows
    ]
    expected = [
        (batch, *zip(*rows[16 * batch : 16 * batch + 16]))
        for batch in range(len(rows) // 16)
    ]
    assert_rows_equal(tokens.encoded_batches(spark, data_dir), expected)


def test_token_frequencies(spark, data_dir):
    model = brute_force.text_model(data_dir)
    tokenized_texts = [
        model.tokens(row["text"]) for row in brute_force.headlines_with_text(data_dir)
    ]
    term_freqs = Counter(token for text in tokenized_texts for token in text)
    doc_freqs = Counter(token for text in tokenized_texts for token in set(text))
    expected = [
        (token, model.ids.get(token), n, doc_freqs[token])
        for token, n in term_freqs.items()
    ]
    assert_rows_equal(tokens.token_frequencies(spark, data_dir), expected)


def test_fallback_words(spark, data_dir):
    model = brute_force.text_model(data_dir)
    counts = Counter(
        word
        for row in brute_force.headlines_with_text(data_dir)
        for word in model.words(row["text"])
    )
    expected = [
        (word, n, list(word), sum(char not in model.ids for char in word))
        for word, n in counts.items()
        if len(word) > 1 and word not in model.ids
    ]
    assert_rows_equal(tokens.fallback_words(spark, data_dir), expected)


def test_vocab_coverage(spark, data_dir):
    model = brute_force.text_model(data_dir)
    expected = []
    for label, texts in map_headlines_by_label(data_dir, model.tokens).items():
        n_tokens = sum(map(len, texts))
        n_unknown = sum(token not in model.ids for text in texts for token in text)
        overflows = [len(text) - 43 for text in texts if len(text) > 43]
        n_padding = sum(43 - len(text) for text in texts if len(text) < 43)
        oov_rate = n_unknown / n_tokens if n_tokens else None
        expected.append(
            (
                label,
                len(texts),
                n_tokens,
                n_unknown,
                oov_rate,
                len(overflows),
                sum(overflows),
                n_padding,
            )
        )
    assert_rows_equal(tokens.vocab_coverage(spark, data_dir), expected)


def test_approx_length_quantiles(spark, data_dir):
    model = brute_force.text_model(data_dir)
    lengths = map_headlines_by_label(data_dir, lambda text: len(model.tokens(text)) + 2)
    rows = sorted(
        tuple(row.values())
        for row in collect_rows(tokens.approx_length_quantiles(spark, data_dir))
    )
    assert [row[:2] for row in rows] == [
        (label, pct) for label in sorted(lengths) for pct in (50, 90, 95, 99)
    ]
    for label, pct, n_rows, estimate in rows:
        assert n_rows == len(lengths[label]) and estimate in lengths[label]
        assert (
            100 * sum(length <= estimate for length in lengths[label])
            >= (pct - 0.5) * n_rows
        )
        assert (
            100 * sum(length < estimate for length in lengths[label])
            <= (pct + 0.5) * n_rows
        )


def test_approx_distinct_words(spark, data_dir):
    model = brute_force.text_model(data_dir)
    texts_by_label = map_headlines_by_label(data_dir, model.segment)
    rows = collect_rows(tokens.approx_distinct_words(spark, data_dir))
    assert sorted(row["label"] for row in rows) == sorted(texts_by_label)
    for row in rows:
        counts = Counter(word for text in texts_by_label[row["label"]] for word in text)
        assert row["n_words"] == counts.total()
        for column, exact in (
            ("distinct_words", len(counts)),
            ("distinct_missing", len(counts.keys() - model.ids)),
        ):
            assert abs(row[column] - exact) <= max(2, 0.05 * exact)


def test_tokenize_spaced_text(spark, data_dir):
    def tokenize(text: str | None) -> tuple:
        return (
            (None, None)
            if text is None
            else (brute_force.split_words(text), model.spaced_ids(text))
        )

    model = brute_force.text_model(data_dir)
    id_cols = {"documents": "doc_id", "headlines": "row_no"}
    expected = [
        (name, row[id_cols[name]], *tokenize(row["text"]))
        for name in id_cols
        for row in table(data_dir, name)
    ]
    assert (
        sorted(
            tuple(row.values())
            for row in collect_rows(tokens.tokenize_spaced_text(spark, data_dir))
        )
        == expected
    )
