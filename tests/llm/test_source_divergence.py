"""Source divergence against a plain-Python count over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from aqflow.llm.source_divergence import source_divergence

COLUMNS = "doc_id long, text string, lang string, source string, n string, size string"


def brute_force(rows, least_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = set()
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= least_docs]
        own = {source: c for (other, source), c in counts.items() if other == lang}
        own = own | {None: sum(own.values(), Counter())}  # None: the whole language
        size = {source: sum(c[term] for term in kept) + len(kept) for source, c in own.items()}
        share = {source: {t: 1 + 10**9 * (c[t] + 1) // size[source] for t in kept} for source, c in own.items()}

        def apart(a, b, term):
            return (share[a][term] - share[b][term]) ** 2 // share[b][term]

        for source in own.keys() - {None}:
            pairs = [(-sum(apart(source, other, t) for t in kept), other) for other in own if other not in (source, None)]
            terms = [(-apart(source, None, t), t) for t in kept if own[source][t] and share[source][t] > share[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda i: (i[0], i[1].encode()))[: top if part == "term" else None]
                found |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(items)}
    return found


def test_equals_brute_force(spark):
    rng = random.Random(5)
    terms = ["ab", "Abc", "añb", "preambles", "preambled", "preamble-x", "x" * 15, "x" * 16, "x" * 17, "x" * 40, "ß", "Ä", "ä", "3d"]
    rows = [
        (i, " ".join(rng.choices(terms, k=rng.randint(0, 12))) + rng.choice([".", "\n", " once%d" % i]), rng.choice("ab"), rng.choice("stuv"), "n", "1")
        for i in range(120)
    ]
    rows += [rows[0]] * 3 + [(None, None, None, None, None, None), (7, "", "a", "only empty", "", ""), (8, "alone", "c", "s", "", ""), (9, None, "c", "t", "", "")]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for least_docs, top in ((3, 4), (1, 200)):
        found = [tuple(row) for row in source_divergence(docs, least_docs, top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute_force(rows, least_docs, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).collect() == []
