"""Test licence matching against brute-force cosine similarity, and inheritance against a parent directory lookup."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import PurePosixPath

import pytest

from loanscape.llm import license_matching
from loanscape.llm.license_matching import (
    LicenseMatcher,
    get_required_terms,
    tokenize_sentences,
    extract_terms,
)
from loanscape.llm.license_templates import (
    RIGHTS_RESERVED,
    UNKNOWN,
    Template,
    standard_templates,
)
from loanscape.llm.licenses import scan_licenses
from loanscape.runtime import create_small_df
from tests.llm.support import generate_prose, collect_records, with_conflicting_columns
from tests.support import unordered

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
MIT_FILE = """Copyright (c) 2020 Someone. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
GPL_HEADER = """/* Tool is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
# The copyright holder is fictional.
BSD_3_PARAGRAPHS = [
    "Copyright (c) 2020 Acme Widgets Inc.\nAll rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n"
    "modification, are permitted provided that the following conditions are met:",
    "* Redistributions of source code must retain the above copyright\n"
    "notice, this list of conditions and the following disclaimer.",
    "* Redistributions in binary form must reproduce the above copyright\n"
    "notice, this list of conditions and the following disclaimer in the\n"
    "documentation and/or other materials provided with the distribution.",
    "* Neither the name of Acme Widgets Inc. nor the names of its\n"
    "contributors may be used to endorse or promote products derived from\n"
    "this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\n'
    "AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.",
]
MATCHER = LicenseMatcher(standard_templates(), 0.55)


def detect_header_license(header: str) -> str | None:
    match = MATCHER.stated_license(
        f"{generate_prose(1, 80)}\n{header}\n{generate_prose(2, 80)}", False
    )
    return match and match[0]


def test_every_template_matches_itself_in_an_ordinary_file():
    for template in standard_templates():
        assert detect_header_license(template.text) == template.license, template


@pytest.mark.parametrize(
    "header, name",
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Released under the MIT License.", "MIT"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("All rights reserved.", RIGHTS_RESERVED),
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        ("Made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"),
        ("/* SPDX-License-Identifier: BUSL-1.1 */", "BUSL-1.1"),
        ("<!-- SPDX-License-Identifier: GPL-2.0+ -->", "GPL-2.0"),
        ("Released under the GNU GPLv3", "GPL-3.0"),
        ("SPDX-License-Identifier: MIT AND Elastic-2.0", UNKNOWN),
        ("Licensed under the Mozilla Public License, Version 1.1", UNKNOWN),
        ("Licensed under CC BY-NC 3.0. All rights reserved.", UNKNOWN),
        (GPL_HEADER.replace("version 2", "version 1"), UNKNOWN),
        ("Mit.", None),
        ("A driving licence is needed.", None),
    ],
)
def test_distinguishes_similar_licenses(header, name):
    assert detect_header_license(header) == name


@pytest.mark.parametrize(
    "line", ['"license": "MIT",\n', "MIT license\n", f"{GPL_HEADER}\n"]
)
def test_candidate_spans_scale_linearly_with_text_length(monkeypatch, line):
    original_runs_near = license_matching._runs_near
    span_counts = Counter()

    def spy_runs_near(*args):
        starts, ends = original_runs_near(*args)
        span_counts[n_lines] += len(starts)
        return starts, ends

    monkeypatch.setattr(license_matching, "_runs_near", spy_runs_near)
    for n_lines in (300, 1200):
        assert MATCHER.stated_license(line * n_lines, False)[0] in ("MIT", "GPL-2.0")
    assert span_counts[1200] == pytest.approx(4 * span_counts[300], rel=0.02)
    assert span_counts[1200] < 20 * len(tokenize_sentences(line * 1200))


@pytest.mark.parametrize("seed", range(20))
def test_random_header_matches_agree_with_brute_force(monkeypatch, seed):
    monkeypatch.setattr(license_matching, "_SENTENCES_AT_ONCE", 7)
    rng = random.Random(seed)
    vocabulary = "of and red green blue grey pink teal 2".split()
    word_lists = [rng.choices(vocabulary, k=rng.randint(1, 9)) for _ in range(6)]
    templates = [
        Template("ABC"[n % 3], " ".join(words), " ".join(words[: n % 3]))
        for n, words in enumerate(word_lists)
    ]
    phrases = rng.choices(
        [*map(" ".join, word_lists), *vocabulary, "other", *"\n" * 12], k=80
    )
    text = " ".join(phrases)
    threshold = rng.uniform(0.2, 0.8)
    sentences = tokenize_sentences(text)

    def compute_tfidf(words: list[str]) -> dict[str, float]:
        weights = {}
        for term, count in Counter(extract_terms(words)).items():
            licenses_with_term = {
                t.license for t in templates if term in extract_terms(t.text.split())
            }
            if licenses_with_term:
                weights[term] = (1 + math.log(count)) * (
                    1 + math.log(3 / len(licenses_with_term))
                )
            else:
                weights[term] = math.sqrt(count) * (1 + math.log(3) / 2)
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = []
    for template, template_words in zip(templates, word_lists):
        for start in range(len(sentences)):
            ends = range(start + 1, len(sentences) + 1)
            spans = {end: sum(sentences[start:end], []) for end in ends}
            covering_end = next(
                (end for end in ends if len(spans[end]) >= len(template_words)),
                ends[-1],
            )
            for end in {covering_end, covering_end - 1} & spans.keys():
                span_vector, template_vector = compute_tfidf(spans[end]), compute_tfidf(
                    template_words
                )
                shared = span_vector.keys() & template_vector.keys()
                cosine = sum(
                    span_vector[term] * template_vector[term] for term in shared
                )
                has_required_terms = get_required_terms(template) <= shared and len(
                    shared
                ) >= min(len(template_vector), 2)
                if cosine >= threshold and has_required_terms:
                    expected.append((start, end, template.license, round(cosine, 6)))
    actual = LicenseMatcher(templates, threshold).matches(text)
    assert [match[:4] for match in actual] == sorted(expected)


def test_inheritance_matches_parent_lookup_on_random_trees(spark):
    rng = random.Random(0)
    license_by_text = {
        "MIT License": "MIT",
        "ISC License": "ISC",
        "Ask us.": None,
        "": None,
    }
    folders = {"/".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(99)}
    tree = {
        (repository, f"{folder}/{name}".lstrip("/")): rng.choices(
            list(license_by_text), [1, 1, 2, 2]
        )[0]
        for repository in "xyz"
        for folder in sorted(folders)
        for name in ("LICENSE", "file")[rng.random() < 0.6 :]
    }

    def resolve_license(repository: str, path: str) -> tuple:
        for source in (
            path,
            *(str(folder / "LICENSE") for folder in PurePosixPath(path).parents),
        ):
            text = tree.get((repository, source), "")
            if license_by_text[text] or text and source.endswith("LICENSE"):
                return license_by_text[text] or UNKNOWN, source
        return None, None

    files = create_small_df(
        spark, [(0, *file, text) for file, text in tree.items()], FILES_SCHEMA
    )
    actual = scan_licenses(files).select("repository", "path", "license", "granted_in")
    assert unordered(actual) == [
        (*file, *resolve_license(*file)) for file in sorted(tree)
    ]


def test_files_use_declared_or_inherited_license(spark):
    tree = [
        ("a", "LICENSE", MIT_FILE, "MIT", "LICENSE"),
        ("a", "main.c", "int x;", "MIT", "LICENSE"),
        ("a", "main.c", "int x;", "MIT", "LICENSE"),
        ("a", "src/deep/er/own.c", GPL_HEADER, "GPL-2.0", "src/deep/er/own.c"),
        ("a", "src/deep/er/beside.c", None, "MIT", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            "Apache License\nVersion 2.0",
            "Apache-2.0",
            "lib/COPYING.txt",
        ),
        ("a", "lib/LICENSE", "All rights reserved.", RIGHTS_RESERVED, "lib/LICENSE"),
        ("a", "./lib//x/y.c", "", "Apache-2.0", "lib/COPYING.txt"),
        ("a", "library/z.c", "A driving licence is needed.", "MIT", "LICENSE"),
        ("a", "docs/LICENSE.md", "Proprietary. Ask us.", UNKNOWN, "docs/LICENSE.md"),
        ("a", "docs/guide/intro.md", "Welcome.", UNKNOWN, "docs/LICENSE.md"),
        ("a", "tools/license.py", "import os", "MIT", "LICENSE"),
        ("a", "odd.c", "// SPDX-License-Identifier: Elastic-2.0", UNKNOWN, "odd.c"),
        ("a", None, "no path", None, None),
        ("b", "lib/other.c", "int y;", None, None),
        (
            "b",
            "tag.py",
            "# SPDX-License-Identifier: BSD-3-Clause",
            "BSD-3-Clause",
            "tag.py",
        ),
        (
            "b",
            "end",
            f"{generate_prose(1, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "end",
        ),
        (None, "LICENSE", "Released under the MIT License.", "MIT", "LICENSE"),
        (None, "orphan.c", "int z;", None, None),
    ]
    rows = [(doc_id or None, *file[:3]) for doc_id, file in enumerate(tree)]
    files = with_conflicting_columns(
        create_small_df(spark, rows, FILES_SCHEMA), "license", "folder", "file", "grant"
    )
    actual = scan_licenses(files).select("doc_id", "license", "granted_in")
    assert unordered(actual) == [
        (doc_id or None, *file[3:]) for doc_id, file in enumerate(tree)
    ]
    assert scan_licenses(files.limit(0)).count() == 0


def test_header_includes_clauses_without_legal_keywords(spark):
    def build_layouts(paragraphs: list[str]) -> list[tuple[str, str]]:
        header = "\n\n".join(paragraphs)
        lines = [paragraph.replace("\n", " ") for paragraph in paragraphs]
        return [
            ("plain.py", f"{header}\n\n{generate_prose(1, 2000)}"),
            ("comment.py", re.sub(r"(?m)^", "# ", header) + "\nimport os"),
            (
                "unparted.txt",
                "\n".join([generate_prose(2, 2000), *lines, generate_prose(3, 2000)]),
            ),
            ("LICENSE", header),
        ]

    texts = build_layouts(BSD_3_PARAGRAPHS) + build_layouts(
        BSD_3_PARAGRAPHS[:4] + BSD_3_PARAGRAPHS[5:]
    )
    files = create_small_df(
        spark, [(n, f"r{n}", *file) for n, file in enumerate(texts)], FILES_SCHEMA
    )
    actual = collect_records(scan_licenses(files).orderBy("doc_id"))
    assert [row["license"] for row in actual] == ["BSD-3-Clause"] * 4 + [
        "BSD-2-Clause"
    ] * 4


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    templates = {
        "A": "red green green blue",
        "B": "red yellow",
        "C": "red yellow",
        "D": "black",
    }
    texts = ["green green blue violet red", "yellow red yellow", "violet"]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(text: str) -> dict[str, float]:
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = sum(
                term in count_terms(template) for template in templates.values()
            )
            idf = 1 + (math.log(4 / doc_freq) if doc_freq else math.log(4) / 2)
            weights[term] = (1 + math.log(count)) * idf
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(text: str, name: str) -> float:
        template_vector = compute_tfidf(templates[name])
        return sum(
            weight * template_vector.get(term, 0)
            for term, weight in compute_tfidf(text).items()
        )

    files = create_small_df(
        spark, [(n, f"r{n}", "LICENSE", t) for n, t in enumerate(texts)], FILES_SCHEMA
    )
    templates_df = create_small_df(
        spark, templates.items(), "license string, text string"
    )
    actual = collect_records(
        scan_licenses(files, templates_df, min_similarity=0.01).orderBy("doc_id")
    )
    assert [row["license"] for row in actual] == ["A", "C", UNKNOWN]
    expected = [cosine_similarity(texts[0], "A"), cosine_similarity(texts[1], "C")]
    assert [row["similarity"] for row in actual[:2]] == pytest.approx(
        expected, abs=1e-6
    )
