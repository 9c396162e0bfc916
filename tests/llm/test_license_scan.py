"""License detections: by hand, and the plain phrases against a search word by word."""

from __future__ import annotations

import random
import re

from aqflow.llm.license_scan import BASE_PHRASES, scan_licenses, scan_text


def labels(text: str) -> list[str]:
    return [d[4] for d in scan_text(text.encode())[1]]


def test_grants_take_mentions_with_them():
    assert labels("Licensed under the Apache License,\n Version 2.0 (the License)") == ["apache-2", "apache-2"]  # the grant and the plain phrase
    assert labels("the Apache License") == ["apache"]
    assert labels("SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl-2"]
    assert labels("under the terms of the GNU Lesser General Public License, version 3") == ["lgpl-3"]
    assert labels("Released under CC BY-NC-SA 4.0.") == ["cc-by-nc-sa", "cc-by-nc"]
    assert labels("All rights reserved. Licensed under the BSD 3-Clause License") == ["all-rights-reserved", "bsd-3"]


def test_ordinary_words_are_no_license():
    for text in ("Er kam mit dem Rad.", "a ruby ring", "permit license plates", "Apache helicopters", "mozilla", ""):
        assert labels(text) == [], text


def test_plain_phrases_equal_a_search_by_words(spark):
    rng = random.Random(2)
    words = " under the mit license apache version 2 cc by nc MIT Läuse 20".split(" ")
    texts = [rng.choice([" ", "-", "\n", ", "]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(phrase for phrase in BASE_PHRASES for _ in range(3)), None, "", "cc by nc " * 20_000]
    rows = [(i % 290, text, "n", "x") for i, text in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, detections string")
    found = sorted((row["doc_id"], row["n_words"], [(d["start"], d["label"]) for d in row["detections"] if d["base"]]) for row in scan_licenses(docs).collect())
    expected = []
    for doc_id, text, *_ in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        expected.append((doc_id, len(own), sorted(places)))
    assert found == sorted(expected)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
