"""Naive row-by-row reference implementations of the library's computations."""

import csv
import io
import math
import re
from collections import Counter
from copy import copy
from functools import cache

import numpy as np

from tests.support.compare import table
from tests.support.odd_tables import REVIEW_HEADER
from tests.support.xlsx_files import read_columns

SPECIAL_TOKEN_PATTERN = re.compile(r"(\[(?:PAD|UNK|CLS|SEP|MASK)\])")


def usable_headlines(data_dir: str) -> list[dict]:
    return [
        row
        for row in table(data_dir, "headlines")
        if row["label"] is not None and row["text"] is not None
    ]


def headlines_with_text(data_dir: str) -> list[dict]:
    return [row for row in table(data_dir, "headlines") if row["text"] is not None]


def resolve_label(
    assigned: str | None, flag: str | None, corrected: str | None
) -> str | None:
    return assigned if flag == "否" else corrected


def resolved_reviews(data_dir: str) -> list[dict]:
    rows = table(data_dir, "review_rows")
    return [
        row
        | {
            "label": resolve_label(
                row["assigned_label"], row["flag"], row["corrected_label"]
            )
        }
        for row in rows
    ]


def sort_labels_by_count_desc(counts: Counter) -> list[str]:
    return sorted(counts, key=lambda label: (-counts[label], label))


def parse_int64(text: str | None) -> int | None:
    is_integer = (
        text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_integer else None


def parse_csv_records(content: str) -> list[tuple]:
    """Parse a corpus file into ``(status, gid, label, text)`` records."""
    records = [
        fields
        for fields in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if fields
    ]
    return [
        (
            ("ok", parse_int64(fields[0]), fields[1] or None, fields[2] or None)
            if len(fields) == 3
            and (not fields[0] or parse_int64(fields[0]) is not None)
            else ("malformed", None, None, None)
        )
        for fields in records[1:]
    ]


def read_corpus_records(data_dir: str) -> list[tuple]:
    return [
        (file["file_id"], *row)
        for file in table(data_dir, "corpus_files")
        for row in parse_csv_records(file["content"])
    ]


@cache
def _read_sheets(
    data_dir: str, sheet: str, *headers: str
) -> dict[int, tuple[str, list[tuple]]]:
    files = table(data_dir, "review_workbooks")
    return {
        file["workbook_id"]: read_columns(file["content"], sheet, list(headers))
        for file in files
    }


def read_review_sheets(data_dir: str) -> dict[int, tuple[str, list[tuple]]]:
    return _read_sheets(data_dir, "分类数据汇总", *REVIEW_HEADER)


def read_sheet_corpus(data_dir: str) -> list[tuple]:
    """Return ``(workbook_id, sheet_row, gid, label, text)`` rows from all review sheets."""
    return [
        (workbook_id, sheet_row, parse_int64(gid), resolve_label(*review_fields), title)
        for workbook_id, (_, rows) in read_review_sheets(data_dir).items()
        for sheet_row, gid, _, title, *review_fields in rows
    ]


def read_catalogues(data_dir: str) -> dict[int, list[str]]:
    sheets = _read_sheets(data_dir, "分类错误率占比", "所有分类")
    return {
        workbook_id: [label for _, label in rows]
        for workbook_id, (_, rows) in sheets.items()
    }


def lowercase(text: str) -> str:
    pieces = SPECIAL_TOKEN_PATTERN.split(text)
    return "".join(
        (
            piece
            if SPECIAL_TOKEN_PATTERN.fullmatch(piece)
            else "".join(map(str.lower, piece))
        )
        for piece in pieces
    )


def split_words(text: str) -> list[str]:
    words = []
    for piece in map(str.rstrip, SPECIAL_TOKEN_PATTERN.split(text)):
        in_word = False
        for i, char in enumerate(
            [piece] if SPECIAL_TOKEN_PATTERN.fullmatch(piece) else piece
        ):
            is_decimal_point = (
                char == "."
                and 0 < i < len(piece) - 1
                and {piece[i - 1], piece[i + 1]} <= set("0123456789")
            )
            is_latin_alnum = (
                char.isalnum()
                if char.isascii()
                else "À" <= char <= "ɏ" and char not in "×÷"
            )
            words += (
                [words.pop() + char]
                if in_word and (is_decimal_point or is_latin_alnum)
                else [char]
            )
            in_word = is_decimal_point or is_latin_alnum
    return words


def best_segmentation(
    text: str, frequencies: dict[str, int], total_freq: int, max_word_length: int
) -> list[str]:
    scores = [0.0] * (len(text) + 1)
    word_lengths = [0] * len(text)
    for start in reversed(range(len(text))):
        candidates = (
            text[start : start + n]
            for n in range(1, min(max_word_length, len(text) - start) + 1)
        )
        scores_by_length = {
            len(word): math.log(frequencies.get(word, 1) / total_freq)
            + scores[start + len(word)]
            for word in candidates
            if len(word) == 1 or word in frequencies
        }
        scores[start] = max(scores_by_length.values())
        word_lengths[start] = max(
            n for n, score in scores_by_length.items() if score >= scores[start] - 1e-9
        )
    words, start = [], 0
    while start < len(text):
        words.append(text[start : start + word_lengths[start]])
        start += word_lengths[start]
    return words


def tuned_embeddings(data_dir: str) -> list[dict]:
    latest_id = table(data_dir, "tuned_checkpoints")[-1]["checkpoint_id"]
    embeddings = [
        row
        for row in table(data_dir, "tuned_embeddings")
        if row["checkpoint_id"] == latest_id
    ]
    return sorted(embeddings, key=lambda row: row["token_id"])


class TextModel:
    """Reference tokenizer and encoder loaded from ``data_dir``, using the pretrained or latest fine-tuned weights."""

    def __init__(self, data_dir: str, tuned: bool = False):
        vocabulary = table(data_dir, "vocabulary")
        word_freqs = {
            row["word"]: row["freq"] for row in table(data_dir, "segment_words")
        }
        self.ids = {row["token"]: row["token_id"] for row in vocabulary}
        self._frequencies = dict.fromkeys(self.ids, 1) | word_freqs
        self._total = sum(word_freqs.values())
        self._longest = max(map(len, self._frequencies))
        embeddings, layers = vocabulary, table(data_dir, "encoder_weights")
        if tuned:
            embeddings, layers = (
                tuned_embeddings(data_dir),
                table(data_dir, "tuned_checkpoints")[-1]["layers"],
            )
        self._embedding = {row["token_id"]: row["embedding"] for row in embeddings}
        self._layers = {
            row["layer"]: (np.array(row["weight"]), np.array(row["bias"]))
            for row in layers
        }
        self.segment, self.features = cache(self.segment), cache(self.features)

    def segment(self, text: str) -> list[str]:
        return best_segmentation(text, self._frequencies, self._total, self._longest)

    def words(self, text: str) -> list[str]:
        pieces = [piece.rstrip() for piece in SPECIAL_TOKEN_PATTERN.split(text)]
        return [
            word
            for piece in pieces
            for word in (
                [piece]
                if SPECIAL_TOKEN_PATTERN.fullmatch(piece)
                else self.segment(piece)
            )
        ]

    def tokens(self, text: str) -> list[str]:
        return [
            token
            for word in self.words(text)
            for token in ([word] if word in self.ids else word)
        ]

    def token_ids(self, text: str) -> list[int]:
        return [self.ids.get(token, self.ids["[UNK]"]) for token in self.tokens(text)]

    def spaced_ids(self, text: str) -> list[int]:
        tokens = [
            token
            for word in split_words(text)
            for token in ([word] if word in self.ids else word)
        ]
        return [self.ids.get(token, self.ids["[UNK]"]) for token in tokens]

    def framed(self, text: str, max_length: int = 45) -> tuple[list[int], list[int]]:
        ids = [
            self.ids["[CLS]"],
            *self.token_ids(text)[: max_length - 2],
            self.ids["[SEP]"],
        ]
        n_padding = max_length - len(ids)
        return ids + [self.ids["[PAD]"]] * n_padding, [1] * len(ids) + [0] * n_padding

    def features(self, text: str) -> np.ndarray:
        def dense(layer, x):
            return x @ self._layers[layer][0].T + self._layers[layer][1]

        def layer_norm(layer, x):
            normalized = (x - x.mean(axis=-1, keepdims=True)) / np.sqrt(
                x.var(axis=-1, keepdims=True) + 1e-12
            )
            return normalized * self._layers[layer][0][0] + self._layers[layer][1]

        embeddings = [
            self._embedding[token_id]
            for token_id, mask in zip(*self.framed(text))
            if mask
        ]
        x = layer_norm(
            "norm0",
            np.array(embeddings) + self._layers["position"][0][: len(embeddings)],
        )
        query = dense("query", x[0])
        keys = dense("key", x)
        values = dense("value", x)
        heads = [
            softmax(keys[:, dims] @ query[dims] / 4) @ values[:, dims]
            for dims in (slice(0, 16), slice(16, 32))
        ]
        hidden = layer_norm("norm1", x[0] + dense("output", np.concatenate(heads)))
        return layer_norm(
            "norm2", hidden + dense("down", np.maximum(dense("up", hidden), 0))
        )


text_model = cache(TextModel)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def examples(data_dir: str, split: str) -> list[tuple[str, np.ndarray]]:
    """Return ``(label, features)`` for a split's labelled examples with valid features, ordered by id."""
    rows = [
        row
        for row in table(data_dir, "hidden_states")
        if row["split"] == split and row["label"] is not None
    ]
    cls_vectors = [
        (row["label"], np.array(row["states"][0] or [], float))
        for row in rows
        if row["states"]
    ]
    return [
        (label, vector)
        for label, vector in cls_vectors
        if len(vector) == 32 and np.isfinite(vector).all()
    ]


def split_equal_batches(rows: list, count: int) -> list[list]:
    batch_size = len(rows) // count
    return (
        [rows[i * batch_size : (i + 1) * batch_size] for i in range(count)]
        if batch_size
        else []
    )


class Head:
    """A linear classification head with its Adam optimizer state."""

    def __init__(self, labels: list[str]):
        self.labels, self.updates = labels, 0
        self.weights = self.m = self.v = np.zeros((len(labels), 33))

    @classmethod
    def stored(cls, data_dir: str, checkpoint_index: int = -1) -> "Head":
        row = table(data_dir, "head_checkpoints")[checkpoint_index]
        head = cls(row["labels"])
        head.weights, head.updates = (
            np.column_stack([row["weight"], row["bias"]]),
            row["optimizer"]["updates"],
        )
        head.m, head.v = np.array(row["optimizer"]["m"]), np.array(
            row["optimizer"]["v"]
        )
        return head

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax(self.weights @ np.append(features, 1))

    def predict(self, features: np.ndarray) -> tuple[str, float, list[float]]:
        probs = self.probabilities(features)
        return self.labels[probs.argmax()], probs.max(), probs.tolist()

    def loss(self, rows: list) -> float | None:
        losses = [
            -math.log(self.probabilities(features)[self.labels.index(label)])
            for label, features in rows
        ]
        return sum(losses) / len(losses) if losses else None

    def accuracy(self, rows: list) -> float | None:
        full_batch_rows = rows[: len(rows) // 16 * 16]
        n_correct = sum(
            self.predict(features)[0] == label for label, features in full_batch_rows
        )
        return 100 * n_correct / len(full_batch_rows) if full_batch_rows else None

    def update(
        self,
        rows: list,
        learning_rate: float,
        class_weights: dict[str, float] | None = None,
    ) -> None:
        sample_weights = np.array(
            [class_weights[label] if class_weights else 1.0 for label, _ in rows]
        )
        gradient = np.zeros_like(self.weights)
        for (label, features), normalized_weight in zip(
            rows, sample_weights / sample_weights.sum()
        ):
            error = self.probabilities(features)
            error[self.labels.index(label)] -= 1
            gradient += normalized_weight * np.outer(error, np.append(features, 1))
        self.updates += 1
        self.m, self.v = (
            0.9 * self.m + 0.1 * gradient,
            0.999 * self.v + 0.001 * gradient**2,
        )
        bias_correction = math.sqrt(1 - 0.999**self.updates) / (1 - 0.9**self.updates)
        self.weights = self.weights - learning_rate * bias_correction * self.m / (
            np.sqrt(self.v) + 1e-8
        )


class HeadReplicas:
    """Data-parallel replicas of a head, with each batch sharded round-robin across them."""

    def __init__(self, head: Head, count: int):
        self.heads = [copy(head) for _ in range(count)]

    def batches(self, rows: list) -> list[list]:
        batch_size = 16 * len(self.heads)
        return [
            rows[start : start + batch_size]
            for start in range(0, len(rows) - batch_size + 1, batch_size)
        ]

    def update(
        self,
        rows: list,
        learning_rate: float,
        class_weights: dict[str, float] | None = None,
    ) -> float:
        """Update each replica on its shard and return the unweighted mean loss before the update."""
        losses = []
        for rank, head in enumerate(self.heads):
            losses.append(head.loss(shard := rows[rank :: len(self.heads)]))
            head.update(shard, learning_rate, class_weights)
        return sum(losses) / len(losses)

    def average(self) -> Head:
        means = np.mean([(head.weights, head.m, head.v) for head in self.heads], axis=0)
        for head in self.heads:
            head.weights, head.m, head.v = means
        return self.heads[0]


def load_classifier(data_dir: str, checkpoint_index: int = -1):
    """Return a function that maps a text to ``(predicted, prob, probs)`` using the given head checkpoint."""
    head = Head.stored(data_dir, checkpoint_index)
    model = text_model(data_dir)
    return lambda text: head.predict(model.features(text))


def load_tuned_classifier(data_dir: str):
    """Return a function that maps a text to ``(predicted, prob, probs)`` using the latest fine-tuned model."""
    checkpoint = table(data_dir, "tuned_checkpoints")[-1]
    model = text_model(data_dir, tuned=True)
    head = Head(checkpoint["labels"])
    layers = {layer["layer"]: layer for layer in checkpoint["layers"]}
    head.weights = np.column_stack([layers["head"]["weight"], layers["head"]["bias"]])
    return lambda text: head.predict(model.features(text))
