"""License notices in documents, found by ordered signature rules.

A text is reduced to its words, so that line breaks, punctuation and case don't matter, and
rules are regular expressions over those words. Every license has a pattern for its name;
from it come three rules: a grant ("licensed under the ..."), an SPDX tag and a mere mention.
A rule runs only on texts that hold its license's keyword.

Detections may overlap. Rules are ordered by priority, and a detection goes if its words lie
within those of one with higher priority, or within a longer one of the same priority: the
grant of "Apache License 2.0" takes the mention of an "Apache License" with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A-Z lowered; what is neither a letter, a digit nor outside ASCII becomes a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# Phrases that always name a license, whatever surrounds them.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# label | keyword | how the license is named, over words in lower case
LICENSES = """
mit | mit | (the )?mit( expat)?( licen[cs]e)?
mit | expat | (the )?expat licen[cs]e
mit | x11 | (the )?x11 licen[cs]e
mit-0 | attribution | mit no attribution( licen[cs]e)?
apache-1 | apache | (the )?apache (software )?licen[cs]e (version |v)?1( [01])?
apache-2 | apache | (the )?apache( software)?( licen[cs]e)? (version |v)?2( 0)?
apache | apache | (the )?apache (software )?licen[cs]e
bsd-0 | bsd | (bsd zero clause|zero clause bsd|0 ?bsd)( licen[cs]e)?
bsd-2 | bsd | (the )?((simplified|freebsd|2 clause|two clause) bsd|bsd 2( clause)?)( licen[cs]e)?
bsd-3 | bsd | (the )?((new|revised|modified|3 clause|three clause) bsd|bsd 3( clause)?)( licen[cs]e)?
bsd-4 | bsd | (the )?((original|old|4 clause|four clause) bsd|bsd 4( clause)?)( licen[cs]e)?
bsd | bsd | (the |a )?bsd( style)? licen[cs]es?
isc | isc | (the )?isc licen[cs]e|isc
agpl-3 | gpl | a ?gpl ?(version |v)?3( 0)?( only| or later)?
agpl-3 | affero | (the )?(gnu )?affero general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)?3( 0)?
agpl | affero | (the )?(gnu )?affero general public licen[cs]e
lgpl-2 | gpl | l ?gpl ?(version |v)?2( [01])?( only| or later)?
lgpl-2 | lesser | (the )?(gnu )?(lesser|library) general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)?2( [01])?
lgpl-3 | gpl | l ?gpl ?(version |v)?3( 0)?( only| or later)?
lgpl-3 | lesser | (the )?(gnu )?lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)?3( 0)?
lgpl | lesser | (the )?(gnu )?lesser general public licen[cs]e
gpl-1 | gpl | (gnu )?gpl ?(version |v)?1( 0)?( only| or later)?
gpl-2 | gpl | (the )?(gnu )?gpl ?(version |v)?2( 0)?( only| or later)?
gpl-2 | general public | (the )?(gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)?2( 0)?
gpl-3 | gpl | (the )?(gnu )?gpl ?(version |v)?3( 0)?( only| or later)?
gpl-3 | general public | (the )?(gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)?3( 0)?
gpl | general public | (the )?(gnu )?general public licen[cs]e
gfdl | free documentation | (the )?(gnu )?free documentation licen[cs]e( version 1( [123])?)?
mpl-1 | mozilla | (the )?mozilla public licen[cs]e (version |v)?1( [01])?
mpl-2 | mozilla | (the )?mozilla public licen[cs]e (version |v)?2( 0)?
mpl | mozilla | (the )?mozilla public licen[cs]e
epl-1 | eclipse | (the )?eclipse public licen[cs]e (version |v)?1( 0)?
epl-2 | eclipse | (the )?eclipse public licen[cs]e (version |v)?2( 0)?
edl-1 | eclipse | (the )?eclipse distribution licen[cs]e( (version |v)?1( 0)?)?
cddl-1 | development and distribution | (the )?common development and distribution licen[cs]e( (version |v)?1( [01])?)?
cpl-1 | common public | (the )?common public licen[cs]e( (version |v)?1( 0)?)?
eupl | european union | (the )?european union public licen[cs]e( (version |v)?1( [0-2])?)?
artistic-1 | artistic | (the )?artistic licen[cs]e 1( 0)?
artistic-2 | artistic | (the )?artistic licen[cs]e 2( 0)?
artistic | artistic | (the )?artistic licen[cs]e
bsl-1 | boost | (the )?boost software licen[cs]e( (version |v)?1( 0)?)?
busl-1 | business source | (the )?business source licen[cs]e( (version |v)?1( 1)?)?
sspl-1 | server side | (the )?server side public licen[cs]e( (version |v)?1)?
elastic-2 | elastic | (the )?elastic licen[cs]e( (version |v)?2( 0)?)?
zlib | zlib | (the )?zlib( libpng)? licen[cs]e
libpng | libpng | (the )?libpng licen[cs]e
openssl | openssl | (the )?openssl licen[cs]e
php-3 | php | (the )?php licen[cs]e( (version |v)?3( 0| 01)?)?
python-2 | python | (the )?(python software foundation|psf|python) licen[cs]e( (version |v)?2( 0)?)?
ruby | ruby | (the )?ruby licen[cs]e
ncsa | ncsa | (the )?(university of illinois )?ncsa( open source)? licen[cs]e
postgresql | postgresql | (the )?postgresql licen[cs]e
w3c | w3c | (the )?w3c software( notice and)? licen[cs]e
wtfpl | want to public | (the )?do what the f[a-z]* you want to public licen[cs]e|wtfpl
unlicense | unlicen | (the )?unlicen[cs]e
ofl-1 | open font | (the )?(sil )?open font licen[cs]e( (version |v)?1( [01])?)?
odbl-1 | open database | (the )?open database licen[cs]e( (version |v)?1( 0)?)?
odc-by-1 | open data commons | (the )?open data commons attribution licen[cs]e( (version |v)?1( 0)?)?
pddl-1 | public domain dedication | (the )?public domain dedication and licen[cs]e( (version |v)?1( 0)?)?
ogl-3 | open government | (the )?open government licen[cs]e( (version |v)?[123]( 0)?)?
cdla-permissive | data license agreement | (the )?community data license agreement permissive( (version |v)?[12]( 0)?)?
cdla-sharing | data license agreement | (the )?community data license agreement sharing( (version |v)?1( 0)?)?
openrail | rail | (the )?(creativeml )?open rail( m)?( licen[cs]e)?|openrail( m)?
llama-community | llama | (the )?llama [1-4]( [0-9])? community licen[cs]e( agreement)?
cc0 | cc0 | cc0( 1 0)?( universal)?
cc0 | cc zero | cc zero
cc-by-nc-nd | cc by | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa( [1-4] [05])?
cc-by-nc | cc by | cc by nc( [1-4] [05])?
cc-by-nd | cc by | cc by nd( [1-4] [05])?
cc-by-sa | cc by | cc by sa( [1-4] [05])?
cc-by | cc by | cc by( [1-4] [05])?
cc-by-nc-nd | creative commons | (the |a )?creative commons attribution non ?commercial no ?deriv(s|atives|ative works)( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc-sa | creative commons | (the |a )?creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc | creative commons | (the |a )?creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nd | creative commons | (the |a )?creative commons attribution no ?deriv(s|atives|ative works)( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-sa | creative commons | (the |a )?creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by | creative commons | (the |a )?creative commons attribution( [1-4] [05])?( international| unported)?( licen[cs]e)?
public-domain | public domain | (the )?public domain
"""
# label | keyword | notices that are complete by themselves
NOTICES = """
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
zlib | as is without any express | this software is provided as is without any express or implied warranty in no event will the authors
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
gpl | free software foundation | you can redistribute it and or modify it under the terms of the gnu general public license
public-domain | no rights reserved | no rights reserved
some-rights-reserved | some rights reserved | some rights reserved
all-rights-reserved | all rights reserved | all rights reserved
"""
_GRANT = (
    r"(licen[cs]ed|released|distributed|available|published|provided|offered|redistributed|covered|dedicated|placed|shared)"
    r"( to you| to| in| into)?( either)?( under)?( the)?( terms)?( and conditions)?( of)? "
)
_TAG = r"spdx licen[cs]e identifier "
# Names that are common words or letters too, so a mere mention says nothing.
_AMBIGUOUS = {"mit", "isc", "cc-by", "public-domain"}


def _rules() -> list[tuple[int, float, str, bytes, re.Pattern]]:
    """(priority, score, label, keyword, pattern), the first priority first."""
    rules = [(0, 1.0, label, phrase, re.escape(phrase)) for phrase, label in BASE_PHRASES.items()]
    for line in NOTICES.strip().splitlines():
        label, keyword, notice = (part.strip() for part in line.split(" | "))
        rules.append((2, 0.5 if label.endswith("reserved") else 1.0, label, keyword, notice))
    for line in LICENSES.strip().splitlines():
        label, keyword, name = (part.strip() for part in line.split(" | "))
        rules.append((1, 1.0, label, keyword, f"{_TAG}({name})"))
        rules.append((2, 1.0, label, keyword, f"{_GRANT}({name})"))
        if label not in _AMBIGUOUS:
            rules.append((3, 0.6, label, keyword, name))
    compiled = [(*rule[:3], rule[3].encode(), re.compile(f"(?<= )(?:{rule[4]})(?= )".encode())) for rule in rules]
    return sorted(compiled, key=lambda rule: rule[0])


@lru_cache
def _rules_by_keyword() -> dict[bytes, list]:
    by_keyword = {}
    for rule in _rules():
        by_keyword.setdefault(rule[3], []).append(rule)
    return by_keyword


def _outermost(found: list[tuple]) -> list[tuple]:
    """Detections (priority, start, end, ...) without those that others take with them."""
    kept = []
    for priority in sorted({d[0] for d in found}):
        # By start, the longest first: what lies within another comes after it.
        rows, widest = [], (-1, -1, -1)
        for d in sorted(kept + [d for d in found if d[0] == priority], key=lambda d: (d[1], -d[2], d[0])):
            inside = d[2] <= widest[2] and (d[1:3] != widest[1:3] or widest[0] < priority)
            if d[0] < priority or priority == 0 or not inside:
                rows.append(d)
            if d[2] > widest[2]:
                widest = d
        kept = rows
    return kept


def scan_text(text: bytes) -> tuple[int, list[tuple[int, int, int, float, str]]]:
    """The number of words, and (priority, start, end, score, label) of every detection in order."""
    words = text.translate(_WORDS).split()
    line = b" %b " % b" ".join(words)
    found = []
    for keyword, rules in _rules_by_keyword().items():
        if keyword in line:
            for priority, score, label, _, pattern in rules:
                found += [(priority, m.start(), m.end(), score, label) for m in pattern.finditer(line)]
    places, at, word = {}, 0, 0
    for place in sorted({place for d in found for place in d[1:3]}):
        word += line.count(b" ", at, place)
        places[place], at = word, place
    # A start follows the space before its word, an end precedes the one after its last.
    found = [(priority, places[start] - 1, places[end], score, label) for priority, start, end, score, label in found]
    return len(words), sorted(_outermost(found), key=lambda d: (d[1], d[2], d[0], d[4]))


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_words and detections, per row of `docs`.

    detections lists label, start and end (places of words, the end excluded), score (1 for a
    grant, less for a mention) and base (whether it is one of BASE_PHRASES), in order. A null
    or empty text has no words and no detections. Whole texts are scanned; repeated rows are
    scanned each; other columns are ignored.
    """
    detection = {"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64(), "base": pa.bool_()}
    kind = pa.list_(pa.struct(list(detection.items())))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = [scan_text(own or b"") for own in batch["text"].cast(pa.binary()).to_pylist()]
            found = [
                [dict(zip(detection, (label, start, end, score, priority == 0))) for priority, start, end, score, label in own]
                for _, own in scans
            ]
            columns = [batch["doc_id"], pa.array([n for n, _ in scans], pa.int64()), pa.array(found, kind)]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "detections"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan,
        f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_words long, "
        "detections array<struct<label:string,start:long,end:long,score:double,base:boolean>>",
    )
