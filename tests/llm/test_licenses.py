"""All repositories and copyright holders in this file are made up for the tests."""

import math
import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.support.frames import frame
from topicmill.llm import licenses
from topicmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEXTS,
    common_templates,
    read_templates,
)

FILES_SCHEMA = "repo string, path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Widgets Ltd. All rights reserved."


def test_notices_are_detected_anywhere_in_text(spark):
    cases = [
        *(
            (f"{textwrap.indent(f'{COPYRIGHT_NOTICE}\n{text}', '# ')}\ncode()", spdx)
            for spdx, text in STANDARD_TEXTS.items()
        ),
        (f"/*\n{STANDARD_TEXTS['MIT']}\n*/\nint main;", "MIT"),
        (
            f"/*\n{generate_text(2, 5_000)}\n\n{STANDARD_TEXTS['ISC']}\n*/\nint main;",
            "ISC",
        ),
        (
            f"# {' '.join(generate_text(3, 5_000).split())}\n#\n{textwrap.indent(STANDARD_TEXTS['MIT'].strip(), '# ')}",
            "MIT",
        ),
        (
            "/* never closed\n" * 50_000
            + textwrap.indent(STANDARD_TEXTS["ISC"], "// "),
            "ISC",
        ),
        (f"{generate_text(1, 30_000)}\nReleased under the MIT Licence.", "MIT"),
        ("// SPDX-License-Identifier: MPL-2.0\ncode()", "MPL-2.0"),
        ("text\nLicensed under CC BY-NC 4.0.\nmore", "CC-BY-NC-4.0"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Released under the Example Widgets License.", None),
        ("A driving licence is issued under the law.", None),
        ("", None),
        (None, None),
    ]
    files = frame(
        spark,
        FILES_SCHEMA,
        [("repo", f"{i}.c", text) for i, (text, _) in enumerate(cases)],
    )
    expected = [
        (f"{i}.c", spdx, spdx and "header") for i, (_, spdx) in enumerate(cases)
    ]
    assert_rows_equal(
        licenses.scan_licenses(files).select("path", "license", "license_origin"),
        expected,
    )


def test_wrapped_headers_match_fully_outside_comments(spark):
    layouts = [
        "{}",
        "Widgets\n\n{}\n\nUsage",
        'import os\n"""Widgets.\n{}\n"""\ncode()',
        "x\n" * 126 + "{}\nmore",
    ]
    cases = [
        (
            f"{spdx}/{width}/{i}.py",
            layout.format(textwrap.fill(text, width, break_long_words=False)),
            spdx,
        )
        for spdx, text in STANDARD_TEXTS.items()
        for width in (50, 79)
        for i, layout in enumerate(layouts)
    ]
    result = licenses.scan_licenses(
        frame(spark, FILES_SCHEMA, [("repo", path, text) for path, text, _ in cases])
    )
    assert_rows_equal(
        result.select("path", "license", "similarity"),
        [(path, spdx, 1.0) for path, _, spdx in cases],
    )


def test_multiline_notice_scores_same_as_single_line(spark):
    notice = " ".join(
        f"Note that {STANDARD_TEXTS['BSD-3-Clause']} End of the note".split()
    )
    texts = [
        f"{generate_text(1, 300)}\n{body}\n{generate_text(2, 300)}"
        for body in (notice, notice.replace(", ", ",\n\n"))
    ]
    single_line, multiline = collect_rows(
        licenses.scan_licenses(
            frame(spark, FILES_SCHEMA, [("repo", "notes", text) for text in texts])
        )
    )
    assert single_line["license"] == multiline["license"] == "BSD-3-Clause"
    assert multiline["similarity"] == pytest.approx(single_line["similarity"], abs=1e-8)


def test_nearest_license_file_is_inherited(spark):
    mit = f"MIT License\n\n{COPYRIGHT_NOTICE}\n\n{STANDARD_TEXTS['MIT']}"
    apache = STANDARD_TEXTS["Apache-2.0"]
    cases = [
        ("a", "LICENSE", mit, "MIT", "license_file", "LICENSE"),
        *[("a", "src/deep/er/x.py", "code()", "MIT", "inherited", "LICENSE")] * 2,
        ("a", "src/license.py", None, "MIT", "inherited", "LICENSE"),
        ("a", None, "code()", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            apache,
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        (
            "a",
            "lib/LICENSE-ISC",
            STANDARD_TEXTS["ISC"],
            "ISC",
            "license_file",
            "lib/LICENSE-ISC",
        ),
        ("a", "./lib//sub/y.py", "", "Apache-2.0", "inherited", "lib/COPYING.txt"),
        (
            "a",
            "lib/sub/own.py",
            "# Licensed under the GPLv2.",
            "GPL-2.0",
            "header",
            "lib/sub/own.py",
        ),
        ("a", "library/z.py", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "vendor/Licence.md",
            "Ask first.",
            "NOASSERTION",
            "license_file",
            "vendor/Licence.md",
        ),
        ("a", "vendor/v.py", "", "NOASSERTION", "inherited", "vendor/Licence.md"),
        ("b", "lib/y.py", "", None, None, None),
        (None, "LICENSE", apache, "Apache-2.0", "license_file", "LICENSE"),
        (None, "lib/y.py", "", "Apache-2.0", "inherited", "LICENSE"),
    ]
    files = with_conflicting_columns(
        frame(spark, FILES_SCHEMA, [case[:3] for case in cases]),
        "license",
        "directory",
        "payload",
        "own",
    )
    result = licenses.scan_licenses(files).select(
        "repo", "path", "license", "license_origin", "license_path", "own"
    )
    assert_rows_equal(result, [(*case[:2], *case[3:], "theirs") for case in cases])


@pytest.mark.parametrize("broadcast_limit", [0, licenses.MAX_BROADCAST_TEMPLATE_BYTES])
def test_similarity_is_tf_idf_cosine_and_uses_no_python_udfs(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    templates = {
        "B": "license to copy and to share",
        "A": "license to copy and to share",
        "C": "no license to sell",
    }
    notice = "license to copy and to share freely"

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def vectorize(text: str) -> dict:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: value / math.hypot(*weights.values())
            for term, value in weights.items()
        }

    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)
    plans, original_stored = [], licenses.stored
    monkeypatch.setattr(
        licenses,
        "stored",
        lambda df: plans.append(get_physical_plan(df)) or original_stored(df),
    )
    monkeypatch.setattr(licenses, "MAX_BROADCAST_TEMPLATE_BYTES", broadcast_limit)
    result = licenses.scan_licenses(
        frame(spark, FILES_SCHEMA, [("r", "f", notice)]),
        read_templates(spark, str(tmp_path)),
    )
    cosine = sum(
        value * vectorize(notice)[term]
        for term, value in vectorize(templates["A"]).items()
    )
    assert_rows_equal(result, [("r", "f", "A", "header", "f", cosine)], tolerance=1e-8)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_license_file_is_matched_regardless_of_wording(spark):
    license_text = "Do as you please with this work, and send us a postcard."
    templates = frame(
        spark,
        "license string, text string",
        [("Postcard", license_text), ("MIT", STANDARD_TEXTS["MIT"])],
    )
    files = [
        ("a", "COPYING", license_text),
        ("a", "x.py", ""),
        ("b", "LICENSE", None),
        ("c", "LICENSE", ""),
    ]
    result = licenses.scan_licenses(
        frame(spark, FILES_SCHEMA, files), templates
    ).select("repo", "license")
    assert_rows_equal(
        result,
        [
            ("a", "Postcard"),
            ("a", "Postcard"),
            ("b", "NOASSERTION"),
            ("c", "NOASSERTION"),
        ],
    )


def test_notices_are_detected_without_license_keywords(spark):
    cases = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "This work is available under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Available under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    files = [
        ("a", "LICENSE", STANDARD_TEXTS["MIT"]),
        *(("a", line, f"{generate_text(1, 50)}\n{line}") for line in cases),
    ]
    result = licenses.scan_licenses(frame(spark, FILES_SCHEMA, files)).select(
        "path", "license"
    )
    assert_rows_equal(result, [("LICENSE", "MIT"), *cases.items()])


def test_header_matches_custom_template(spark):
    license_text = "Do as you please with this work, and send us a postcard."
    templates = frame(
        spark, "license string, text string", [("Postcard", license_text)]
    )
    result = licenses.scan_licenses(
        frame(spark, FILES_SCHEMA, [("a", "x.py", f"# {license_text}\ncode()")]),
        templates,
    )
    assert_rows_equal(
        result.select("license", "license_origin", "similarity"),
        [("Postcard", "header", 1.0)],
    )


def test_declared_license_takes_precedence_over_inherited(spark):
    one_line_isc = " ".join(STANDARD_TEXTS["ISC"].split())
    full_license_name = "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    cases = {
        "// Copyright (c) 2020 Foo Inc. SPDX-License-Identifier: GPL-3.0": "GPL-3.0",
        f"Copyright 2020 J. Foo and Bar Inc. {one_line_isc}": "ISC",
        f"Copyright (c) 2020 Foo {one_line_isc}": "ISC",
        " ".join(
            f"{generate_text(1, 60)}. Licensed under CC BY-NC 4.0. {generate_text(2, 60)}".split()
        ): "CC-BY-NC-4.0",
        f"This work is licensed under {full_license_name}.": "CC-BY-NC-SA-4.0",
        "# SPDX-License-Identifier: Unlicense": "Unlicense",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "# SPDX-License-Identifier: BUSL-1.1": "NOASSERTION",
        f"# {COPYRIGHT_NOTICE}\n# SPDX-License-Identifier: EPL-2.0": "NOASSERTION",
    }
    files = [
        ("a", "LICENSE", STANDARD_TEXTS["MIT"]),
        *(("a", str(i), text) for i, text in enumerate(cases)),
    ]
    result = licenses.scan_licenses(frame(spark, FILES_SCHEMA, files)).select(
        "path", "license"
    )
    assert_rows_equal(
        result,
        [
            ("LICENSE", "MIT"),
            *((str(i), spdx) for i, spdx in enumerate(cases.values())),
        ],
    )


def test_weak_match_on_small_section_does_not_classify_license_file(spark):
    near_match = STANDARD_TEXTS["Apache-2.0"].replace(
        "Apache License, Version 2.0", "Widget Public License, Version 7"
    )
    cases = {
        "short": (near_match, "Apache-2.0"),
        "long": (f"{generate_text(1, 3_000)}\n\n{near_match}", "NOASSERTION"),
        "with its own header": (
            f"{generate_text(1, 3_000)}\n\n{near_match}\n\n{STANDARD_TEXTS['MPL-1.1']}",
            "MPL-1.1",
        ),
        "with another scheme": (
            f"{generate_text(1, 3_000)}\n{STANDARD_TEXTS['MPL-2.0'].replace('https', 'http')}",
            "MPL-2.0",
        ),
    }
    result = licenses.scan_licenses(
        frame(
            spark,
            FILES_SCHEMA,
            [(repo, "LICENSE", text) for repo, (text, _) in cases.items()],
        )
    )
    assert_rows_equal(
        result.select("repo", "license"),
        [(repo, spdx) for repo, (_, spdx) in cases.items()],
    )


def test_duplicate_headers_are_scored_once(spark, monkeypatch):
    scored_counts = []
    original_notices = licenses._notices
    monkeypatch.setattr(
        licenses,
        "_notices",
        lambda df, max_span: scored_counts.append(df.count())
        or original_notices(df, max_span),
    )
    header = textwrap.indent(STANDARD_TEXTS["Apache-2.0"], "# ")
    render_code = (
        "\n\nimport sys\n\n\ndef scaled_{0}(value):\n    return {0} * value\n".format
    )
    files = [
        ("a", f"{i}.py", f"# Copyright {1900 + i} Firm {i}\n{header}{render_code(i)}")
        for i in range(100)
    ]
    assert_rows_equal(
        licenses.scan_licenses(frame(spark, FILES_SCHEMA, files)).select("license"),
        [("Apache-2.0",)] * 100,
    )
    assert scored_counts == [1]


@pytest.mark.parametrize("min_similarity", [0.3, licenses.MIN_SIMILARITY])
def test_similarity_matches_brute_force_scoring_of_all_spans_and_templates(
    spark, min_similarity
):
    def count_terms(text: str) -> Counter:
        normalized = (
            text.lower().replace("licence", "license").replace("https:", "http:")
        )
        words = re.findall(r"[^\W_]+(?:\.[0-9]+)*", normalized)
        return Counter([*words, *pairwise(words)])

    def vectorize(text: str) -> dict:
        idf = {
            term: 1 + math.log((1 + len(templates)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: value / math.hypot(*weights.values())
            for term, value in weights.items()
        }

    def find_best_similarity(text: str) -> float | None:
        segments = re.split(r"\n|(?<=[.!?]) ", text)
        span_vectors = [
            vectorize(" ".join(segments[start:end]))
            for start, end in combinations(range(len(segments) + 1), 2)
        ]
        cosines = [
            (spdx, sum(template[t] * span[t] for t in template.keys() & span))
            for spdx, template in template_vectors
            for span in span_vectors
        ]
        candidates = [
            (spdx != ALL_RIGHTS_RESERVED, cosine)
            for spdx, cosine in cosines
            if cosine >= min_similarity
        ]
        return max(candidates)[1] if candidates else None

    templates = common_templates(spark).collect()
    doc_freq = Counter(term for _, text in templates for term in count_terms(text))
    template_vectors = [(spdx, vectorize(text)) for spdx, text in templates]
    excerpts = [
        excerpt
        for text in STANDARD_TEXTS.values()
        for width in (20, 300)
        for excerpt in textwrap.wrap(text, width)
    ]
    texts = [
        f"{generate_text(i, 5)}\n{textwrap.fill(excerpt, 70)}\n{generate_text(-i, 5)}"
        for i, excerpt in enumerate(excerpts)
    ]
    files = frame(
        spark, FILES_SCHEMA, [("a", str(i), text) for i, text in enumerate(texts)]
    )
    result = licenses.scan_licenses(files, min_similarity=min_similarity).select(
        "path", "similarity"
    )
    assert_rows_equal(
        result,
        [(str(i), find_best_similarity(text)) for i, text in enumerate(texts)],
        tolerance=1e-8,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(licenses.scan_licenses(frame(spark, FILES_SCHEMA, []))) == []
