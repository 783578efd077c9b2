"""Tests for license scanning using synthetic source trees."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from cyclewatch.llm import licenses
from cyclewatch.llm.license_templates import RIGHTS_RESERVED, load_full_texts
from cyclewatch.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    random_prose,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    random_words,
)

_FILES_SCHEMA = "at int, repo string, path string, text string"
_GPL_HEADER = """# Copyright 2020 Ann Example. All rights reserved.
# You can redistribute it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License.
print("hello")"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GPL_2_HEADER = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""


def _comment_out(text: str, prefix: str) -> str:
    return "".join(f"{prefix} {line}\n" for line in text.splitlines())


def test_headers_override_license_inherited_from_nearest_directory(spark):
    cases = [
        (
            "r",
            "LICENSE",
            "MIT Licence\n\nCopyright 2020 Ann Example",
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("r", "a/b/c/deep.py", "plain", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/COPYING.txt",
            "Apache License\n  Version 2.0",
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("r", ".\\lib//x/y.c", None, "Apache-2.0", "inherited", "lib/COPYING.txt"),
        ("r", "library/z.c", "", "MIT", "inherited", "LICENSE"),
        ("r", "lib/own.py", _GPL_HEADER, "GPL-3.0", "header", "lib/own.py"),
        (
            "r",
            "lib/license.py",
            "check the driving license",
            "Apache-2.0",
            "inherited",
            "lib/COPYING.txt",
        ),
        (
            "r",
            "end.md",
            "words\n" * 300_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "end.md",
        ),
        (
            "r",
            "tag.c",
            "// SPDX-License-Identifier: LGPL-2.1",
            "LGPL-2.1",
            "header",
            "tag.c",
        ),
        (
            "r",
            "closed.c",
            "All rights reserved.",
            RIGHTS_RESERVED,
            "header",
            "closed.c",
        ),
        ("r", "odd/LICENSE.md", None, UNRECOGNISED, "license_file", "odd/LICENSE.md"),
        ("r", "odd/file", "x", UNRECOGNISED, "inherited", "odd/LICENSE.md"),
        ("r", None, "x", None, None, None),
        ("other", "lib/y.c", "x", None, None, None),
        (None, "LICENSE-MIT", "MIT License", "MIT", "license_file", "LICENSE-MIT"),
        (None, "LICENSE-ISC", "ISC License", "ISC", "license_file", "LICENSE-ISC"),
        (None, "", "x", "ISC", "inherited", "LICENSE-ISC"),
    ]
    cases += cases[:2]
    result_df = scan_licenses(
        with_conflicting_columns(
            table(spark, _FILES_SCHEMA, [(i, *case) for i, case in enumerate(cases)])
        )
    )
    rows = collect_sorted_rows(result_df, "at")
    assert [(row["license"], row["origin"], row["license_path"]) for row in rows] == [
        case[3:] for case in cases
    ]
    assert_conflicting_columns_preserved(rows)
    assert "Python" not in get_executed_plan(result_df)


def test_similarity_matches_tf_idf_cosine_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_MOST_BROADCAST_POSTINGS", 0)
    templates = {
        "sharing": "license to share and share alike",
        "keeping": "license to keep",
    }
    header = "a license to share and share"

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *itertools.pairwise(text.split())])

    def compute_tf_idf(text: str) -> dict:
        doc_freq = {
            term: sum(term in count_terms(template) for template in templates.values())
            or 2
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates["sharing"]).get(term, 0)
        for term, weight in compute_tf_idf(header).items()
    )
    templates_df = table(
        spark,
        "license string, text string",
        [*templates.items(), (None, "x"), ("y", None)],
    )
    (row,) = scan_licenses(
        table(spark, _FILES_SCHEMA, [(0, "r", "f", header)]), templates_df
    ).collect()
    assert (row["license"], row["similarity"]) == ("sharing", pytest.approx(cosine))


def test_scores_multiline_notices_as_one_block(spark):
    rng = random.Random(1)
    filler = "".join(f"{random_prose(rng, 1)}\n" for _ in range(200))
    cases = [
        (f"/*{_comment_out(_MPL_HEADER, ' *')} */\n{filler}", "MPL-2.0"),
        (_comment_out(_MPL_HEADER, "#").replace("\n", "\r\n") + filler, "MPL-2.0"),
        (_comment_out(filler * 50 + _MPL_HEADER + filler, "//"), "MPL-2.0"),
        (f"{filler}<!-- {_MPL_HEADER} -->{filler}", "MPL-2.0"),
        (f"{filler}\n{_MPL_HEADER}\n{filler}", "MPL-2.0"),
        (_comment_out(_GPL_2_HEADER, "#") + filler, "GPL-2.0"),
        (
            _comment_out(_GPL_2_HEADER.replace("version 2", "version 3"), "--")
            + filler,
            "GPL-3.0",
        ),
        (
            _comment_out(
                _GPL_2_HEADER.replace("version 2", "version 2.1").replace(
                    "GNU", "GNU Lesser"
                ),
                ";",
            ),
            "LGPL-2.1",
        ),
    ]
    files = [
        (-1, "r", "LICENSE", "MIT License"),
        *((i, "r", f"f{i}", text) for i, (text, _) in enumerate(cases)),
    ]
    rows = collect_sorted_rows(scan_licenses(table(spark, _FILES_SCHEMA, files)), "at")[
        1:
    ]
    assert [(row["license"], row["origin"]) for row in rows] == [
        (name, "header") for _, name in cases
    ]


def test_matches_license_files_on_full_text(spark):
    texts = load_full_texts()
    copyright_notice = "Copyright 2020 Ann Example\n\nAll rights reserved.\n\n"
    cases = [(copyright_notice + text, name) for name, text in texts.items()]
    cases.append(
        (
            texts["Apache-2.0"]
            + "\nThe bundled parser has its own terms:\n\nMIT License",
            "Apache-2.0",
        )
    )
    # Synthetic approximation of the AGPL, whose text is nearly identical to the GPL.
    agpl_text = (
        texts["GPL-3.0"]
        .replace("GNU G", "GNU Affero G")
        .replace("29 June", "19 November")
    )
    cases += [
        (copyright_notice + agpl_text, "AGPL-3.0"),
        (copyright_notice, RIGHTS_RESERVED),
    ]
    files = [(i, "r", f"{i}/LICENSE", text) for i, (text, _) in enumerate(cases)]
    files += [(i, "r", f"{i}/src/main.c", "x") for i in range(len(cases))]
    rows = collect_sorted_rows(scan_licenses(table(spark, _FILES_SCHEMA, files)), "at")
    assert [row["license"] for row in rows] == [
        name for _, name in cases for _ in range(2)
    ]
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-3.0"} <= set(texts)


def test_ignores_incidental_word_overlap(spark):
    cases = {
        "Wer kommt\nmit?": None,
        "Reserved.": None,
        "License: MIT": "MIT",
        "Unlicense": "Unlicense",
    }
    cases |= {
        "By nd.": None,
        "CC BY": "CC-BY-4.0",
        "CC BY-ND": "CC-BY-ND-4.0",
        "Apache License": "Apache-2.0",
    }
    files_df = table(
        spark, _FILES_SCHEMA, [(i, "r", f"f{i}", text) for i, text in enumerate(cases)]
    )
    assert [
        row["license"] for row in collect_sorted_rows(scan_licenses(files_df), "at")
    ] == list(cases.values())


def test_prefilter_terms_derive_from_templates_and_drop_no_matches(spark, monkeypatch):
    rng = random.Random(2)
    # Synthetic licenses that contain no legal vocabulary.
    templates = [
        random_prose(rng, 2).lower().replace(".", "").split() for _ in range(6)
    ]
    templates_df = table(
        spark,
        "license string, text string",
        [(tokens[0], " ".join(tokens)) for tokens in templates],
    )
    texts = [
        " ".join(word for word in tokens if rng.random() < 0.55)
        for tokens in templates * 30
    ]
    files_df = table(
        spark, _FILES_SCHEMA, [(i, "r", f"f{i}", text) for i, text in enumerate(texts)]
    )
    rows = collect_sorted_rows(scan_licenses(files_df, templates_df), "at")
    assert 30 < sum(row["origin"] == "header" for row in rows) < 150
    monkeypatch.setattr(
        licenses,
        "_cues",
        lambda index_df, *_: [row["term"] for row in index_df.collect()],
    )
    assert collect_sorted_rows(scan_licenses(files_df, templates_df), "at") == rows


def test_explicit_declarations_do_not_match_similar_licenses(spark):
    tag = "// SPDX-License-Identifier: "
    cases = {
        tag + "BUSL-1.1": UNRECOGNISED,
        tag + "SSPL-1.0": UNRECOGNISED,
        tag + "MIT-0": UNRECOGNISED,
        tag + "MIT AND GPL-3.0": "MIT AND GPL-3.0",
        tag
        + "(GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */": "GPL-2.0 OR BSD-3-Clause",
        f"{tag}MIT\nint x;\n{tag}LicenseRef-Mine": f"MIT AND {UNRECOGNISED}",
        tag + "GPL-3.0-or-later": "GPL-3.0",
        **{tag + name: name for name in load_full_texts()},
        "Licensed under the Apache License, Version 1.1": UNRECOGNISED,
        "Mozilla Public License, version 1.1": "MPL-1.1",
        "Release notes\n\nVersion 2.0\n\nFaster.": None,
    }
    files = [
        (-1, "r", "LICENSE", "MIT License"),
        *((i, "r", f"f{i}", text) for i, text in enumerate(cases)),
    ]
    rows = collect_sorted_rows(
        scan_licenses(
            table(spark, _FILES_SCHEMA, files).selectExpr("*", "1 AS license")
        ),
        "at",
    )[1:]
    expected = [
        (name, "header") if name else ("MIT", "inherited") for name in cases.values()
    ]
    assert [(row["license"], row["origin"]) for row in rows] == expected


@pytest.mark.parametrize("most_cues", [0, 100_000])
def test_scan_of_random_trees_matches_python_reference(spark, monkeypatch, most_cues):
    monkeypatch.setattr(licenses, "_MOST_INLINED_CUES", most_cues)
    rng = random.Random(3)
    # Synthetic licenses that contain no legal vocabulary.
    templates = {f"licence {i}": random_words(rng, 12) for i in range(5)}

    def count_terms(tokens: list[str]) -> Counter:
        return Counter([*tokens, *itertools.pairwise(tokens)])

    def compute_tf_idf(tokens: list[str]) -> dict:
        doc_freq = {
            term: sum(term in count_terms(template) for template in templates.values())
            or 5
            for term in count_terms(tokens)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(6 / (1 + doc_freq[term])))
            for term, n in count_terms(tokens).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def match_license(tokens: list[str]) -> str | None:
        query = compute_tf_idf(tokens)
        vectors = {
            name: compute_tf_idf(template) for name, template in templates.items()
        }
        cosine, name = max(
            (sum(query[term] * vectors[name].get(term, 0) for term in query), name)
            for name in vectors
        )
        return name if cosine >= 0.6 else None

    files = {}
    for i in range(300):
        path = (
            *rng.choices("abc", k=rng.randint(1, 5)),
            "LICENSE" if rng.random() < 0.08 else f"f{i}",
        )
        files[path] = [
            word for word in rng.choice(list(templates.values())) if rng.random() < 0.55
        ]

    def resolve_license(path: tuple) -> str | None:
        license_paths = [
            candidate
            for depth in range(len(path) - 1, 0, -1)
            if (candidate := (*path[:depth], "LICENSE")) in files
        ]
        return match_license(files[path]) or (
            match_license(files[license_paths[0]]) or UNRECOGNISED
            if license_paths
            else None
        )

    rows = [
        (i, path[0], "/".join(path[1:]), " ".join(files[path]))
        for i, path in enumerate(files)
    ]
    templates_df = table(
        spark,
        "license string, text string",
        [(name, " ".join(templates[name])) for name in templates],
    )
    actual = collect_sorted_rows(
        scan_licenses(table(spark, _FILES_SCHEMA, rows), templates_df), "at"
    )
    assert [row["license"] for row in actual] == list(map(resolve_license, files))
    assert {"header", "license_file", "inherited"} <= {row["origin"] for row in actual}


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, _FILES_SCHEMA, [])).isEmpty()
