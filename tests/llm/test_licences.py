"""Licence scans against a plain search, and licence expressions. The notices are made up for the tests."""

import random
import re

import pytest

from leaguecast.llm.licences import NOTICES, PHRASES, evaluate, postfix, scan_licences
from tests.llm.test_text_jobs import by_id, made_up_texts


def made_up_notices(seed=6):
    rng = random.Random(seed)
    parts = ["Licensed under CC BY-NC 4.0.", "ALL  rights\nreserved", "GNU General Public License, version 3.", "cc", "BY", "by",
             "general", "public license", "wall rights reserved", "all rights reserveds", "été", "MIT License", "--", "\n", "cc by "]
    return [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(60)]


def test_places_equal_a_plain_search(spark):
    texts = dict(enumerate([*made_up_texts(n=10), *made_up_notices(), "cc by", "cc", "by", " cc by ", "cc by " * 20_000]))
    docs = spark.createDataFrame([(i, t, 1, "x", 0.5) for i, t in texts.items()],
                                 "doc_id long, text string, n_words int, licences string, restriction double").repartition(3)
    found = by_id(scan_licences(docs))
    assert len(found) == len(texts)
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = lambda phrase: [k for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert found[i]["n_words"] == len(words)
        assert [tuple(p) for p in found[i]["places"]] == sorted((k, label) for p, label in PHRASES.items() for k in places(p))
        assert found[i]["licences"] == sorted({label for p, label in {**NOTICES, **PHRASES}.items() if places(p)})


@pytest.mark.parametrize("text, expected, score, names", [
    ("MIT", "MIT", 0.1, ["mit"]),
    ("GPL-2.0-only OR MIT", "GPL-2.0-only MIT or", 0.1, ["gpl-2.0-only", "mit"]),
    ("MIT AND GPL-3.0-only WITH Some-exception */", "MIT GPL-3.0-only Some-exception with and", 0.3, ["mit", "gpl-3.0-only"]),
    ("(MIT or Apache-2.0) and CC-BY-NC-4.0 -->", "MIT Apache-2.0 or CC-BY-NC-4.0 and", 0.8, ["mit", "apache-2.0", "cc-by-nc-4.0"]),
    ("MIT or BSD-3-Clause and GPL-3.0", "MIT BSD-3-Clause GPL-3.0 and or", 0.1, ["mit", "bsd-3-clause", "gpl-3.0"]),
    ("MIT and (GPL-3.0", "MIT", 0.1, ["mit"]), ("MIT or", "MIT", 0.1, ["mit"]), (") MIT", "", 0.0, []), ("", "", 0.0, []),
])
def test_expressions_are_read_by_precedence(text, expected, score, names):
    parsed = postfix(text.encode())
    assert " ".join(parsed) == expected
    assert evaluate(parsed) == (pytest.approx(score), names)


def test_tags_and_odd_tables(spark):
    rows = [(1, "# SPDX-License-Identifier: (MIT OR GPL-2.0)\nall rights of others"), (1, "/* spdx-license-identifier:*/ x"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(scan_licences(docs).collect(), key=lambda r: -r["n_words"])
    assert [(r["licences"], r["expressions"], r["restriction"]) for r in found] == [
        (["gpl-2.0", "mit"], ["MIT GPL-2.0 or"], 0.1), ([], [], 0.0), ([], [], 0.0)]
    assert scan_licences(docs.where("doc_id = 7")).count() == 0
