"""Small versions of all input tables, covering the edge cases their schemas allow.

All data is synthetic, including the corrupt files and malformed text. The data is skewed: one
label, one article, one text and one run each account for about a third of their table. IDs span
the full 64-bit range, and the model has custom dimensions and non-contiguous token IDs.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.xlsx_files import build_xlsx_archive, workbook

LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
VECTOR_TYPE = pa.list_(pa.float32())
MATRIX_TYPE = pa.list_(VECTOR_TYPE)
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

TOPIC_WORDS = {
    "街坊": ["街道", "小区", "街道办"],
    "邻里": ["邻居", "楼上", "楼上楼下"],
    "园艺": ["花园", "种花", "园丁"],
    "DIY": ["diy", "木头", "钉子"],
}
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "街坊 ",
    "diy",
    "茶道,烘焙",
    "it's",
    "\\",
    "7",
    "～",
    "😀",
    "null",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\u3000\t",
        "NA",
        "null",
        "exit",
        "exit\r",
        " ab ",
        "a b",
        "\u200b\u200b\u200b",
        "\x1fab\x85",
    ),
    *(
        'say "hi", then',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines\n",
        "crlf\r\ninside",
        "lone\rreturn",
        "#hash",
    ),
    *(
        "a [SEP] b ",
        "[SEP] [SEP]",
        "[PAD]",
        "[[CLS]]",
        "Ab[MASK]C[Sep]",
        "[MASK",
        "[UNK]\xa0",
        "&quot;&amp;",
    ),
    *(
        "ΟΔΟΣ ΟΔΟΣ",
        "İI",
        "e\u0301\u0301",
        "😀𠀀街道😀",
        "\ufeffbom",
        "哈哈哈哈哈",
        "甲乙丙",
    ),
    *("gid,label,text", "nul\x00char"),
    "花园丁楼上楼下" * 400,
]
EDGE_CASE_IDS = [-(2**63), -1, 0, 65_535, 65_536, 2**40 - 1, 2**40, 2**63 - 1]
REVIEW_HEADER = ["gid", "ds", "新闻标题", "分类", "是否异常", "正确分类"]
TUNED_TABLES = ("tuned_checkpoints", "tuned_embeddings")
MODEL_TABLES = (
    "vocabulary",
    "segment_words",
    "encoder_weights",
    "head_checkpoints",
    *TUNED_TABLES,
)


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


class _TableFactory:
    def __init__(self):
        self.random = random.Random(7)
        self.numbers = np.random.default_rng(7)

    def ids(self, count: int) -> list[int]:
        random_ids = [self.random.getrandbits(64) - 2**63 for _ in range(count // 3)]
        ids = [*EDGE_CASE_IDS, *random_ids, *range(131_000, 131_000 + count)][:count]
        return self.random.sample(ids, count)

    def normal(self, *shape: int, scale: float = 1.0) -> list:
        return (self.numbers.normal(size=shape) * scale).tolist()

    def example(self) -> tuple[str | None, str | None]:
        topic = self.random.choice(["街坊", *TOPIC_WORDS])
        choices = TOPIC_WORDS[topic] * 2 + ["的", "今天", "，", "Ok", "龘"]
        words = self.random.choices(choices, k=self.random.randint(2, 9))
        text = (
            "街道小区"
            if topic == "街坊" and self.random.random() < 0.8
            else "".join(words)
        )
        return (
            (
                self.random.choice(EDGE_CASE_LABELS)
                if self.random.random() < 0.08
                else topic
            ),
            (
                self.random.choice(EDGE_CASE_TEXTS)
                if self.random.random() < 0.05
                else text
            ),
        )

    def examples(self, count: int) -> list[tuple]:
        return [self.example() for _ in range(count - len(EDGE_CASE_TEXTS))] + [
            ("园艺", text) for text in EDGE_CASE_TEXTS
        ]

    def gid(self) -> int | None:
        return self.random.choice(
            [2**62, 2**62, None, *self.random.sample(range(-20, 200), 3)]
        )

    def review(self, label: str | None, text: str | None) -> tuple:
        flag = self.random.choice(["否"] * 8 + ["是", "是", "否 ", "", None])
        corrected_label = self.random.choice([None, "", label, "邻里", "园艺"])
        return (
            self.gid(),
            self.random.choice(["20240301", "2024-03-02", None]),
            text,
            label,
            flag,
            corrected_label,
        )

    def headlines(self) -> pa.Table:
        rows = [
            (row_no, self.gid(), *example)
            for row_no, example in zip(self.ids(400), self.examples(400))
        ]
        return _table(rows, row_no=LONG, gid=LONG, label=TEXT, text=TEXT)

    def corpus_files(self) -> pa.Table:
        def generate_csv(count: int, **dialect) -> str:
            buffer = io.StringIO()
            rows = [(self.gid(), *example) for example in self.examples(count)]
            csv.writer(buffer, **dialect).writerows(
                [("gid", "label", "text"), *rows, *rows[:3]]
            )
            return buffer.getvalue()

        malformed = '1,a\n1,a,b,c\n12x7,a,b\n 5,a,b\n5.0,a,b\n９,a,b\n9223372036854775808,a,b\n"7\n",a,b\n \n""\n'
        contents = [
            generate_csv(200, lineterminator="\r\n"),
            "\ufeff"
            + generate_csv(60, lineterminator="\n", quoting=csv.QUOTE_ALL).removesuffix(
                "\n"
            ),
            f"gid,label,text\n\n\r\n{malformed},,\n-9223372036854775808,a,b\n007,a,\n\n",
            "\n\ngid,label,text\n3,a,b",
            "gid,label,text",
            "\ufeff",
            "",
        ]
        rows = [
            (file_id, "same name.csv", content)
            for file_id, content in zip(self.ids(len(contents)), contents)
        ]
        return _table(rows, file_id=LONG, file_name=TEXT, content=TEXT)

    def review_rows(self) -> pa.Table:
        rows = [
            (review_id, *self.review(*example))
            for review_id, example in zip(self.ids(200), self.examples(200))
        ]
        return _table(
            rows,
            review_id=LONG,
            gid=LONG,
            ds=TEXT,
            title=TEXT,
            assigned_label=TEXT,
            flag=TEXT,
            corrected_label=TEXT,
        )

    def review_workbooks(self) -> pa.Table:
        def generate_sheet(count: int) -> list[list]:
            xml_safe_examples = [
                pair
                for pair in self.examples(count)
                if not {"\x00", "\x1f"} & set(pair[1] or "")
            ]
            edge_case_rows = [
                ["12", 20240301, "t", "园艺", "否", None],
                ["待补", None, None, None, None, None],
                [None] * 6,
            ]
            return [
                REVIEW_HEADER,
                *edge_case_rows,
                *(list(self.review(*example)) for example in xml_safe_examples),
            ]

        label_rows = [
            ["序号", "所有分类"],
            [1, "街坊"],
            [2, None],
            [3, " 园艺 "],
            [4, "街坊"],
        ]
        label_rows += [[], [6, "无人用"], [7, ""]]
        valid_workbook = workbook(
            {"分类数据汇总": generate_sheet(150), "分类错误率占比": label_rows}
        )
        reordered = [["备注", *reversed(row)] for row in generate_sheet(90)]
        contents = [
            valid_workbook,
            workbook(
                {
                    "说明": [["x"]],
                    "分类错误率占比": label_rows[:2],
                    "分类数据汇总": reordered,
                },
                inline=True,
            ),
            workbook(
                {"分类数据汇总": [REVIEW_HEADER], "分类错误率占比": label_rows[:1]}
            ),
            workbook(
                {
                    "分类数据汇总": [row[:5] for row in generate_sheet(40)],
                    "分类错误率占比": label_rows,
                }
            ),
            workbook({"分类数据汇总 ": generate_sheet(40)}),
            build_xlsx_archive({"分类数据汇总": "<row><c>", "分类错误率占比": "<row>"}),
            valid_workbook[: len(valid_workbook) // 2],
            b"",
        ]
        rows = [
            (id_, "r.xlsx", START_TIME - timedelta(days=id_ % 90), content)
            for id_, content in zip(self.ids(8), contents)
        ]
        return _table(
            rows, workbook_id=LONG, file_name=TEXT, saved_at=TIME, content=pa.binary()
        )

    def incoming_lines(self) -> pa.Table:
        timestamps = (
            START_TIME
            + timedelta(minutes=self.random.choice([-40_000, -1, 0, 59, 60, 200]))
            for _ in range(100)
        )
        rows = [
            (line_id, sent_at, text)
            for line_id, sent_at, (_, text) in zip(
                self.ids(100), timestamps, self.examples(100)
            )
        ]
        return _table(
            rows + rows[:10] + rows[:1] * 50, line_id=LONG, sent_at=TIME, text=TEXT
        )

    def hidden_states(self) -> pa.Table:
        centroids = {
            topic: np.array(self.normal(32, scale=0.4)) for topic in TOPIC_WORDS
        }
        labels = [label for label, _ in self.examples(300)]
        states = [
            [
                (centroids.get(label, 0) + np.array(self.normal(32))).tolist(),
                [float("nan")],
            ]
            for label in labels
        ]
        invalid_states = [
            [[value] + [0.0] * 31]
            for value in (None, float("nan"), float("inf"), -float("inf"))
        ]
        states[:10] = [
            None,
            [],
            [None],
            [[]],
            [[0.0] * 31],
            [[0.0] * 33],
            *invalid_states,
        ]
        splits = self.random.choices(["train", "test"], [3, 1], k=300)
        states[-1], splits[-1] = [self.normal(32, scale=1e30)], "Train"
        rows = list(zip(self.ids(300), splits, labels, states))
        return _table(rows, example_id=LONG, split=TEXT, label=TEXT, states=MATRIX_TYPE)

    def train_runs(self) -> pa.Table:
        paths = [
            None,
            "",
            "200",
            "a.b/m_step_0200.pt.bak",
            "m_step_.pt",
            "m_1.x_y",
            "m_5\n",
            "m_５.pt",
            "m_-5.pt",
        ]
        paths += ["m_" + "9" * 18, "m_" + "9" * 19, "m_7 (1).pt", "3.a_4", "x\n8.pt"]
        names = ["m_v2.1 x", "模型", "100%s"]
        rows = [
            (
                run_id,
                names[run_id % 3] if run_id < 12 else "idle",
                path,
                True,
                START_TIME,
            )
            for run_id, path in enumerate(paths)
        ]
        return _table(
            rows,
            run_id=LONG,
            model_name=TEXT,
            train_from=TEXT,
            on_eval=pa.bool_(),
            started_at=TIME,
        )

    def train_steps(self) -> pa.Table:
        accuracies = [None] * 9 + [
            0.0,
            35.15625,
            75.0,
            75.0,
            80.01875,
            87.5,
            100.0,
            100.5,
            -1.0,
            float("nan"),
        ]
        runs = [
            (0, 65_500, 1, 150),
            (1, 0, 2**38, 60),
            (3, 0, 1, 60),
            (4, 5, 1, 3),
            (99, 0, 1, 30),
        ]
        rows = []
        for run_id, first_step, stride, count in runs:
            for i in self.random.sample(range(count), count - count // 40):
                loss = (
                    None
                    if self.random.random() < 0.02 or run_id == 4
                    else self.random.random()
                )
                accuracy = (
                    None
                    if run_id == 4
                    else self.random.choice(accuracies[: 10 + i // 4])
                )
                rows.append(
                    (
                        run_id,
                        first_step + i * stride,
                        *divmod(i, 25),
                        loss,
                        accuracy,
                        START_TIME - timedelta(days=i),
                    )
                )
        return _table(
            rows + rows[::7] + rows[:1] * 100,
            run_id=LONG,
            step=LONG,
            epoch=pa.int32(),
            batch_no=LONG,
            loss=pa.float64(),
            accuracy=pa.float64(),
            logged_at=TIME,
        )

    def vocabulary(self) -> pa.Table:
        words = [word for words in TOPIC_WORDS.values() for word in words[:2]]
        tokens = [
            "a",
            "[UNK]",
            "[SEP]",
            "[PAD]",
            "[CLS]",
            "[MASK]",
            *words,
            *"街道办楼上的园丁哈σbok😀",
            "哈哈",
            "##a",
        ]
        tokens += ['"', ",", "\\", "#", "", "x y", "街道", "[SEP]"]
        rows = [
            (i * 3 + (i > 20) * 2**40, token, self.normal(32))
            for i, token in enumerate(tokens)
        ]
        return _table(rows, token_id=LONG, token=TEXT, embedding=VECTOR_TYPE)

    def segment_words(self) -> pa.Table:
        rows = [
            (word, self.random.randint(5, 500))
            for words in TOPIC_WORDS.values()
            for word in words
        ]
        rows += [
            ("甲乙", 9),
            ("乙丙", 9),
            ("今天", 300),
            ("的", 900),
            ("😀𠀀", 4),
            (" b", 3),
        ]
        rows += [("[", 9_000), ("SEP]", 9_000)]
        return _table(rows, word=TEXT, freq=LONG)

    def encoder_weights(self) -> pa.Table:
        shapes = dict.fromkeys(["query", "key", "value", "output"], (32, 32)) | {
            "up": (48, 32),
            "down": (32, 48),
        }
        rows = []
        for layer, (out_dim, in_dim) in shapes.items():
            rows.append(
                (
                    layer,
                    self.normal(out_dim, in_dim, scale=0.15),
                    self.normal(out_dim, scale=0.1),
                )
            )
        for layer in ("norm0", "norm1", "norm2"):
            rows.append(
                (
                    layer,
                    [self.numbers.uniform(0.5, 1.5, 32).tolist()],
                    self.normal(32, scale=0.1),
                )
            )
        rows.append(("position", self.normal(50, 32, scale=0.1), []))
        return _table(rows, layer=TEXT, weight=MATRIX_TYPE, bias=VECTOR_TYPE)

    def head_checkpoints(self) -> pa.Table:
        def generate_head(*labels: str) -> tuple:
            k = len(labels)
            moments = {
                "m": self.normal(k, 33, scale=0.01),
                "v": np.square(self.normal(k, 33, scale=0.05)).tolist(),
            }
            return (
                labels,
                self.normal(k, 32, scale=0.3),
                self.normal(k, scale=0.1),
                {"updates": 151, **moments},
            )

        shared_head = generate_head("园艺", "街坊")
        rows = [
            (-3, "_old: a/b [1]*_step_7.pt", *shared_head),
            (2, "no step.pt", *shared_head),
            (5, "no step.pt", *generate_head("DIY")),
            (
                2**40,
                "模型_Accuracy_1_0_step_150.pt",
                *generate_head("邻里", "街坊", "it's", "园艺", "从未见过", ""),
            ),
        ]
        labels_type = pa.list_(TEXT)
        optimizer_type = pa.struct(
            {"updates": LONG, "m": MATRIX_TYPE, "v": MATRIX_TYPE}
        )
        return _table(
            rows,
            checkpoint_id=LONG,
            file_name=TEXT,
            labels=labels_type,
            weight=MATRIX_TYPE,
            bias=VECTOR_TYPE,
            optimizer=optimizer_type,
        )

    def moments(self, tensor: list) -> tuple[list, list]:
        return (
            self.normal(*np.shape(tensor), scale=0.01),
            self.numbers.uniform(1e-4, 1e-3, np.shape(tensor)).tolist(),
        )

    def tuned_checkpoints(self) -> pa.Table:
        def generate_model(*labels: str) -> tuple:
            head = (
                "head",
                self.normal(len(labels), 32, scale=0.3),
                self.normal(len(labels), scale=0.1),
            )
            layers = self.random.sample(
                [head, *zip(*self.encoder_weights().to_pydict().values())], 11
            )
            return (
                labels,
                171,
                [
                    (*layer, *self.moments(layer[1]), *self.moments(layer[2]))
                    for layer in layers
                ],
            )

        rows = [
            (-1, "no step.pt", *generate_model("园艺")),
            (
                2**40,
                "全量_Accuracy_1_0_step_170.pt",
                *generate_model("邻里", "街坊", "园艺", "从未见过", ""),
            ),
        ]
        moment_fields = {
            "weight_m": MATRIX_TYPE,
            "weight_v": MATRIX_TYPE,
            "bias_m": VECTOR_TYPE,
            "bias_v": VECTOR_TYPE,
        }
        layers_type = pa.list_(
            pa.struct(
                {"layer": TEXT, "weight": MATRIX_TYPE, "bias": VECTOR_TYPE}
                | moment_fields
            )
        )
        return _table(
            rows,
            checkpoint_id=LONG,
            file_name=TEXT,
            labels=pa.list_(TEXT),
            updates=LONG,
            layers=layers_type,
        )

    def documents(self) -> pa.Table:
        space_separated_texts = [
            "Té 7.2.",
            "1..2 .5 v1.2.3 3.x 1,5",
            "a×b÷c ÀɏɐŁódź",
            "diy DIY diy2 it's",
            "٣.١ １.２",
            "diy " * 30_000,
        ]
        return _table(
            list(
                enumerate([*EDGE_CASE_TEXTS, *space_separated_texts, "7." * 30_000], -5)
            ),
            doc_id=LONG,
            text=TEXT,
        )

    def tuned_embeddings(self) -> pa.Table:
        pairs = product((-1, 2**40), self.vocabulary()["token_id"].to_pylist())
        rows = [
            (entry_id, *pair, self.normal(32), *self.moments([0] * 32))
            for entry_id, pair in enumerate(pairs)
        ]
        return _table(
            rows,
            entry_id=LONG,
            checkpoint_id=LONG,
            token_id=LONG,
            embedding=VECTOR_TYPE,
            m=VECTOR_TYPE,
            v=VECTOR_TYPE,
        )


def _build_tables() -> dict[str, pa.Table]:
    factory = _TableFactory()
    data_table_names = [
        "headlines",
        "corpus_files",
        "review_rows",
        "review_workbooks",
        "incoming_lines",
        "hidden_states",
    ]
    tables = {
        name: getattr(factory, name)()
        for name in [*data_table_names, "train_runs", "train_steps", *MODEL_TABLES]
    }
    tables["documents"] = factory.documents()
    return {
        name: table.take(factory.numbers.permutation(table.num_rows))
        for name, table in tables.items()
    }


def write_edge_case_tables(output_dir: Path) -> str:
    """Write each table as a directory of three Parquet part files."""
    for name, table in _build_tables().items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write the model tables in full and all other tables with their schema but no rows."""
    for name, table in _build_tables().items():
        pq.write_table(
            table if name in MODEL_TABLES else table[:0], output_dir / f"{name}.parquet"
        )
    return str(output_dir)
