import random

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.frames import frame
from tests.support.xlsx_files import build_xlsx_archive, workbook
from topicmill.functions.text import SPECIAL_TOKENS
from topicmill.kernels.xlsx import read_sheet
from topicmill.sources import line_files, workbooks

HEADER_ROW_XML = '<row><c t="inlineStr"><is><t>x</t></is></c></row>'


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>3.000007252E9</v></c>", "3000007252"),
        ("<c><v>-12.0</v></c>", "-12"),
        ("<c><v>9223372036854775807</v></c>", "9223372036854775807"),
        ("<c><v>1.5</v></c>", "1.5"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="str"><f>A1</f><v>1.0</v></c>', "1.0"),
        ('<c t="s"><v>0</v></c>', "东京都"),
        (
            '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_c_xD800_</t></is></c>',
            "a\rb_x000D_c_xD800_",
        ),
    ],
)
def test_parses_cell_values_as_text(cell, text):
    shared_strings = (
        "<si><r><t>东京</t></r><r><t>都</t></r><rPh><t>phonetic hint</t></rPh></si>"
    )
    assert read_sheet(
        build_xlsx_archive({"s": f"{HEADER_ROW_XML}<row>{cell}</row>"}, shared_strings),
        "s",
        ["x"],
    ) == ("ok", [(2, text)])


def test_handles_columns_beyond_z_and_skipped_rows():
    rows = '<row r="1"><c r="AB1" t="str"><v>x</v></c></row><row r="9"><c r="AA9"><v>1</v></c><c><v>2</v></c></row>'
    assert read_sheet(build_xlsx_archive({"s": rows}), "s", ["x"]) == ("ok", [(9, "2")])


@pytest.mark.parametrize("rows", ["", HEADER_ROW_XML.replace("<row>", '<row r="2">')])
def test_header_must_be_the_first_row(rows):
    assert read_sheet(build_xlsx_archive({"s": rows}), "s", ["x"]) == (
        "missing_column",
        [],
    )


def test_corrupted_workbook_is_unreadable_or_parsed_correctly():
    # Simulate corruption by flipping bits in one byte at a time.
    original = workbook({"s": [["x"], ["a value"]], "other": [["y"]]})
    rng = random.Random(0)
    for offset in range(len(original)):
        corrupted = (
            original[:offset]
            + bytes([original[offset] ^ rng.randrange(1, 256)])
            + original[offset + 1 :]
        )
        assert read_sheet(corrupted, "s", ["x"]) in [
            ("unreadable", []),
            ("ok", [(2, "a value")]),
        ]


def test_reads_workbook_directory_with_custom_sheet_name(spark, tmp_path):
    sheet = [
        list(workbooks.REVIEW_HEADERS.values()),
        [5, 20240301, "t", "a", "否", None],
    ]
    (tmp_path / "late").mkdir()
    for name in ("17.xlsx", "017.xlsx", "late/17.xlsx", "notes.txt"):
        (tmp_path / name).write_bytes(workbook({"March": sheet}))
    reviews_df = workbooks.get_sheet_rows(
        workbooks.scan_reviews(workbooks.read_workbooks(spark, str(tmp_path)), "March")
    )
    assert_rows_equal(
        reviews_df.selectExpr("workbook_id = 17", "gid"),
        [(True, 5), (False, 5), (False, 5)],
    )


def test_rejects_zero_byte_workbooks(spark, tmp_path):
    (tmp_path / "5.xlsx").touch()
    (tmp_path / "空 100%.xlsx").touch()
    (tmp_path / "满 100%.xlsx").write_bytes(
        workbook({"March": [list(workbooks.REVIEW_HEADERS.values())]})
    )
    scan = workbooks.scan_reviews(
        workbooks.read_workbooks(spark, str(tmp_path)), "March"
    )
    rejected_df = workbooks.get_rejected_workbooks(scan).drop("workbook_id")
    assert_rows_equal(
        rejected_df, [("5.xlsx", "unreadable"), ("空 100%.xlsx", "unreadable")]
    )


def test_vocabulary_file_assigns_token_ids_by_line_number(spark, tmp_path):
    tokens = [*SPECIAL_TOKENS, " a ", '"', "", "#", "b\r", " a ", ""]
    token_rows = [(10 * i, token) for i, token in enumerate(tokens)]
    vocabulary = frame(spark, "token_id bigint, token string", reversed(token_rows))
    line_files.write_vocabulary(vocabulary, str(tmp_path / "vocabulary"))
    (file,) = (tmp_path / "vocabulary").glob("*.txt")
    assert file.read_bytes().decode() == "".join(f"{token}\n" for token in tokens)
    last_line_by_token = {token: line_no for line_no, token in enumerate(tokens)}
    expected = [
        (token, line_no, tokens.count(token))
        for token, line_no in last_line_by_token.items()
    ]
    assert_rows_equal(line_files.read_vocabulary(spark, str(file)), expected)


def test_vocabulary_file_requires_all_special_tokens(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("\n".join(SPECIAL_TOKENS[:4]))
    with pytest.raises(ValueError, match="MASK"):
        line_files.read_vocabulary(spark, str(tmp_path / "vocab.txt"))
