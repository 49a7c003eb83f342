"""Tests for licence detection. The files and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path, PurePosixPath

import pytest

from musterbook.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    load_license_texts,
)
from musterbook.llm.licenses import UNKNOWN, detect_licenses, compute_similarities
from tests.llm.support import sorted_tuples, random_text, with_conflicting_columns

MIT = "Released under the MIT License."
GPL = "SPDX-License-Identifier: GPL-2.0"
SYSTEM_LICENSES_DIR = "/usr/share/common-licenses"


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string")


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    passages_df = spark.createDataFrame(
        [(1, "a A b z")], "passage_id int, passage string"
    )
    result_df = compute_similarities(
        passages_df, [("one", "a b"), ("two", "b c"), ("three", "d")]
    )
    rare_idf, common_idf, unseen_idf = (1 + math.log(4 / (1 + n)) for n in (1, 2, 0))
    repeated_weight = (1 + math.log(2)) * rare_idf
    norm_product = math.hypot(repeated_weight, common_idf, unseen_idf) * math.hypot(
        rare_idf, common_idf
    )
    expected = {
        "one": (repeated_weight * rare_idf + common_idf**2) / norm_product,
        "two": common_idf**2 / norm_product,
    }
    assert dict(result_df.select("license", "similarity").collect()) == pytest.approx(
        expected
    )


def test_detects_every_template_in_rewrapped_comment(spark):
    def make_source_file(notice):
        lines = textwrap.wrap(" ".join(notice.split()), 60, break_on_hyphens=False)
        comment = ["Copyright (c) 2021 Ann Other. All rights reserved.", "", *lines]
        return (
            "".join(f"# {line}\n" for line in comment)
            + f"\nimport this\n{random_text(1, 200)}"
        )

    rows = [
        (str(n), make_source_file(notice)) for n, (_, notice) in enumerate(TEMPLATES)
    ]
    actual = dict(
        detect_licenses(files(spark, rows)).select("path", "license").collect()
    )
    assert actual == {str(n): name for n, (name, _) in enumerate(TEMPLATES)}


def test_files_inherit_from_nearest_license_file_on_edge_cases(spark):
    rows = [
        ("a/LICENSE", MIT, "MIT", "license_file", "a/LICENSE"),
        ("a/x/y/deep.py", None, "MIT", "inherited", "a/LICENSE"),
        ("./a//twice.py", "", "MIT", "inherited", "a/LICENSE"),
        ("./a//twice.py", "", "MIT", "inherited", "a/LICENSE"),
        ("a/license.py", "check(licence)", "MIT", "inherited", "a/LICENSE"),
        ("a/own.c", f"{random_text(1, 50_000)}. {GPL}", "GPL-2.0", "header", "a/own.c"),
        ("a/mine", "All rights reserved.", ALL_RIGHTS_RESERVED, "header", "a/mine"),
        ("a/v/COPYING.txt", GPL, "GPL-2.0", "license_file", "a/v/COPYING.txt"),
        ("a/v/LICENSE-NOTES", "None.", UNKNOWN, "license_file", "a/v/LICENSE-NOTES"),
        ("a/v/z/lib.c", "", "GPL-2.0", "inherited", "a/v/COPYING.txt"),
        ("a/w/LICENSE", None, UNKNOWN, "license_file", "a/w/LICENSE"),
        ("a/w/lib.c", "", UNKNOWN, "inherited", "a/w/LICENSE"),
        (
            "ab/other",
            "She lost her driving license under the bridge.",
            None,
            None,
            None,
        ),
        (None, MIT, "MIT", "header", None),
        (None, None, None, None, None),
    ]
    files_df = with_conflicting_columns(files(spark, [row[:2] for row in rows]))
    result_df = detect_licenses(files_df)
    result_df = result_df.select(
        "path", "text", "license", "origin", "license_path", "key"
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        (*row, "mine") for row in rows
    )


def test_root_license_file_applies_to_every_path(spark):
    files_df = files(spark, [("LICENSE", MIT), ("top", ""), ("/a/b", ""), (None, "")])
    actual = dict(detect_licenses(files_df).select("path", "license").collect())
    assert actual == {"LICENSE": "MIT", "top": "MIT", "/a/b": "MIT", None: None}


def test_distinguishes_license_files_from_similarly_named_files(spark):
    license_files = (
        """LICENSE-APACHE-2.0 LICENSE-2.0.txt LICENSE.MIT MIT-LICENSE.md COPYING.LESSER
        COPYING3 licence_mit.rst LICENSE.GPLv2""".split()
    )
    other_files = [
        "license_check.py",
        "copyright-tool.sh",
        "license-1.2.jar",
        "driving-license.txt",
    ]
    rows = [(f"{name}/{name}", MIT) for name in license_files + other_files]
    rows += [(f"{name}/main.c", "") for name in license_files + other_files]
    inherited_rows = (
        detect_licenses(files(spark, rows)).filter("origin = 'inherited'").collect()
    )
    assert {row.path for row in inherited_rows} == {
        f"{name}/main.c" for name in license_files
    }


def test_spdx_tags_versions_and_negations_resolve_to_license_or_unknown(spark):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
        "/* SPDX-License-Identifier: MIT OR Apache-2.0 */": "MIT OR Apache-2.0",
        "<!-- SPDX-License-Identifier: (GPL-2.0+ WITH note)-->": "(GPL-2.0+ WITH note)",
        f"{GPL}\nSPDX-License-Identifier: ISC.": "(GPL-2.0) AND (ISC)",
        "This file is not licensed under the MIT License.": UNKNOWN,
        "# This file is not\n# licensed under the MIT License.": UNKNOWN,
        f"It is no longer licensed under the ISC License. {MIT}": "MIT",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        "Licensed under CC BY-NC 2.5.": UNKNOWN,
        "Licensed under a Creative Commons Attribution 3.0 International License.": UNKNOWN,
        "Licensed under the GNU Affero General Public License, version 1.": UNKNOWN,
        "Licensed under the Apache License, Version 1.1.": UNKNOWN,
    }
    files_df = files(spark, [("LICENSE", MIT), *(("a.c", text) for text in expected)])
    result_df = detect_licenses(files_df).filter("origin = 'header'")
    assert dict(result_df.select("text", "license").collect()) == expected


@pytest.mark.skipif(
    not Path(SYSTEM_LICENSES_DIR).is_dir(), reason="the system has no licence texts"
)
def test_detects_system_license_files_by_title_or_full_text(spark):
    license_texts = load_license_texts(SYSTEM_LICENSES_DIR)
    single_line_df = files(
        spark,
        [(f"{name}/COPYING", " ".join(text.split())) for name, text in license_texts],
    )
    spdx_ids = {name: re.sub(r"(-\d)$", r"\1.0", name) for name, _ in license_texts}
    spdx_ids |= {"BSD": "BSD-3-Clause", "Artistic": UNKNOWN}
    original_df = files(
        spark, [(f"{name}/COPYING", text) for name, text in license_texts]
    )
    for row in detect_licenses(original_df).collect():
        assert row.license == spdx_ids[row.path.partition("/")[0]]
    for row in detect_licenses(single_line_df, license_texts).collect():
        assert row.license == row.path.partition("/")[0]


def test_detection_and_inheritance_match_reference_on_random_tree(spark):
    rng = random.Random(1)
    templates = [(name, f"license {random_text(name, 6)}") for name in "ABCD"]
    doc_freq = Counter(
        term for _, text in templates for term in set(re.findall("[a-z]+", text))
    )

    def compute_tf_idf(text):
        counts = Counter(re.findall("[a-z]+", text))
        idf = {term: 1 + math.log(5 / (1 + doc_freq[term])) for term in counts}
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def match_license(text):
        text_vector = compute_tf_idf(text)
        cosine, name = max(
            (
                sum(
                    weight * text_vector.get(term, 0)
                    for term, weight in compute_tf_idf(template).items()
                ),
                name,
            )
            for name, template in templates
        )
        return name if cosine >= 0.75 else None

    texts = {}
    for n in range(400):
        path = "/".join(
            [*rng.choices("abc", k=1 + n % 4), "LICENSE" if n % 15 == 3 else str(n)]
        )
        words = [
            *rng.choice(templates)[1].split()[: rng.randint(1, 7)],
            random_text(n, n % 3),
        ]
        texts[path] = " ".join(words)
    expected = {}
    for path, text in texts.items():
        candidate_paths = (
            f"{parent}/LICENSE" for parent in PurePosixPath(path).parents
        )
        license_path = (
            path
            if match_license(text)
            else next(filter(texts.__contains__, candidate_paths), None)
        )
        expected[path] = (
            license_path and (match_license(texts[license_path]) or UNKNOWN),
            license_path,
        )
    actual = detect_licenses(files(spark, list(texts.items())), templates).collect()
    assert {row.path: (row.license, row.license_path) for row in actual} == expected


def test_empty_input_returns_no_licenses(spark):
    assert detect_licenses(files(spark, [])).select("license").collect() == []
