import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.frames import evaluate
from tests.support.odd_tables import EDGE_CASE_TEXTS
from topicmill.functions import naming, text, vectors
from topicmill.functions.framing import SequenceFormat


def assert_function_outputs(spark, function, value_type: str, cases: dict):
    assert dict(zip(cases, evaluate(spark, function, value_type, cases))) == cases


def test_whitespace_matches_python_isspace():
    assert list(text.WHITE_SPACE) == [
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    ]


def test_long_enough_counts_code_points_after_trimming(spark):
    cases = {
        " ab ": False,
        "a b": True,
        "\u3000ab\x1f": False,
        "\u200bab": True,
        "😀😀": False,
        "": False,
        None: None,
    }
    assert_function_outputs(spark, text.long_enough, "string", cases)


def test_parse_int64_accepts_only_plain_integers(spark):
    invalid_inputs = ["", " 5", "5\n", "5.0", "1e3", "５", str(2**63), None]
    assert_function_outputs(
        spark,
        text.parse_int64,
        "string",
        {"007": 7, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid_inputs),
    )


def test_lowercasing_preserves_special_tokens_and_ignores_context(spark):
    cases = {
        "Ab[MASK]C[Sep]": "ab[MASK]c[sep]",
        "ΟΔΟΣ": "οδοσ",
        "İI": "i\u0307i",
        None: None,
    }
    cases |= {
        sample: brute_force.lowercase(sample)
        for sample in EDGE_CASE_TEXTS
        if sample is not None
    }
    assert_function_outputs(spark, text.lower_except_tokens, "string", cases)
    assert_function_outputs(
        spark,
        lambda value: text.lower_except_tokens(text.lower_except_tokens(value)),
        "string",
        cases,
    )


def test_split_preserves_tokens_and_strips_only_trailing_whitespace(spark):
    cases = {
        "a [SEP] b ": ["a", "[SEP]", " b"],
        "[SEP] [SEP]": ["[SEP]", "[SEP]"],
        "[[CLS]]": ["[", "[CLS]", "]"],
    }
    assert_function_outputs(
        spark,
        text.split_at_tokens,
        "string",
        cases | {" \t": [], "": [], "[sep] ": ["[sep]"], None: None},
    )


def test_split_accepts_custom_tokens(spark):
    cases = {"c++x<s>": ["c++", "x", "<s>"]}
    assert_function_outputs(
        spark,
        lambda value: text.split_at_tokens(value, ["<s>", "c++"]),
        "string",
        cases,
    )


@pytest.mark.parametrize(
    ("length", "ids", "framed", "mask"),
    [
        (8, [5, 7, 8, 9, 1], [2, 5, 7, 8, 9, 1, 3, 0], [1, 1, 1, 1, 1, 1, 1, 0]),
        (4, [5, 7, 8, 9, 1], [2, 5, 7, 3], [1, 1, 1, 1]),
        (4, [], [2, 3, 0, 0], [1, 1, 0, 0]),
        (4, [0], [2, 0, 3, 0], [1, 1, 1, 0]),
        (4, None, None, None),
    ],
)
def test_sequence_format_builds_input_ids_and_attention_mask(
    spark, length, ids, framed, mask
):
    sequence_format = SequenceFormat(start_id=2, end_id=3, pad_id=0, max_length=length)
    assert evaluate(spark, sequence_format.input_ids, "array<bigint>", [ids]) == [
        framed
    ]
    assert evaluate(spark, sequence_format.attention_mask, "array<bigint>", [ids]) == [
        mask
    ]


def test_sequence_format_requires_room_for_start_and_end_tokens():
    with pytest.raises(ValueError, match="max_length"):
        SequenceFormat(2, 3, 0, max_length=1)


@pytest.mark.parametrize("shift", [0, 1e9, -1e9])
def test_logit_functions_are_shift_invariant(spark, shift):
    def apply_to_logits(function):
        return evaluate(
            spark, function, "array<double>", [[1 + shift, 3 + shift, 3 + shift]]
        )[0]

    exp_sum = math.e + 2 * math.e**3
    assert apply_to_logits(vectors.argmax) == 1
    assert apply_to_logits(vectors.softmax) == pytest.approx(
        [math.e / exp_sum, math.e**3 / exp_sum, math.e**3 / exp_sum]
    )
    assert apply_to_logits(
        lambda logits: vectors.cross_entropy(logits, F.lit(0))
    ) == pytest.approx(math.log(exp_sum) - 1)


def test_checkpoint_names_match_between_spark_and_python(spark):
    formatted_accuracies = {
        87.5: "87_5",
        75.0: "75_0",
        0.0: "0_0",
        100.0: "100_0",
        35.15625: "35_1562",
        0.09375: "0_0938",
    }
    formatted_accuracies |= {
        80.01875: str(round(80.01875, 4)).replace(".", "_"),
        0.0001: "0_0001",
        99.99999: "100_0",
    }
    expected_names = {
        accuracy: f"m.1%d_Accuracy_{formatted}_step_200.pt"
        for accuracy, formatted in formatted_accuracies.items()
    }
    assert {
        accuracy: naming.format_checkpoint_name("m.1%d", accuracy, 200)
        for accuracy in expected_names
    } == expected_names
    assert_function_outputs(
        spark,
        lambda value: naming.checkpoint_name(F.lit("m.1%d"), value, F.lit(200)),
        "double",
        expected_names,
    )


def test_step_is_parsed_between_last_underscore_and_next_dot(spark):
    def parse_expected_step(path: str) -> int | None:
        step_text = path.rpartition("_")[2].partition(".")[0]
        return (
            int(step_text)
            if step_text.isascii() and step_text.isdigit() and len(step_text) <= 18
            else None
        )

    paths = [
        "".join(parts)
        for parts in product(["", "_", ".", "07", "x", "\n", "1" * 16], repeat=4)
    ]
    expected_steps = {path: parse_expected_step(path) for path in paths}
    assert {path: naming.parse_step(path) for path in expected_steps} == expected_steps
    assert_function_outputs(spark, naming.checkpoint_step, "string", expected_steps)
