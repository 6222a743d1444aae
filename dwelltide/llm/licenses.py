"""Find licence statements and evaluate licence expressions.

Two Aho-Corasick automata pass over each text once: one finds notice phrases as
whole words, the other identifier tags such as ``SPDX-License-Identifier:``. The
expression after a tag is read by a shunting-yard parser (``WITH`` binds before
``AND``, ``AND`` before ``OR``) and evaluated to whether it permits free reuse.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from dwelltide.llm.blocks import slices

#: Notices whose places are counted, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Notices that name a licence, by its SPDX identifier, and the openings of licence texts.
LICENCE_PHRASES = {
    "apache license 2 0": "Apache-2.0",
    "apache license version 2 0": "Apache-2.0",
    "boost software license": "BSL-1.0",
    "bsd 2 clause": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "cc by 4 0": "CC-BY-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "cc by nc nd 4 0": "CC-BY-NC-ND-4.0",
    "cc by nc sa 4 0": "CC-BY-NC-SA-4.0",
    "cc by nd 4 0": "CC-BY-ND-4.0",
    "cc by sa 3 0": "CC-BY-SA-3.0",
    "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc0 1 0": "CC0-1.0",
    "creative commons attribution 4 0": "CC-BY-4.0",
    "creative commons attribution noncommercial 4 0": "CC-BY-NC-4.0",
    "creative commons attribution sharealike 4 0": "CC-BY-SA-4.0",
    "eclipse public license": "EPL",
    "gnu affero general public license": "AGPL-3.0",
    "gnu free documentation license": "GFDL",
    "gnu general public license version 2": "GPL-2.0",
    "gnu general public license version 3": "GPL-3.0",
    "gnu lesser general public license": "LGPL",
    "isc license": "ISC",
    "mit license": "MIT",
    "mozilla public license": "MPL-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "MIT",
    "permission to use copy modify and or distribute this software for any purpose": "ISC",
    "public domain dedication": "CC0-1.0",
    "redistribution and use in source and binary forms": "BSD",
    "sil open font license": "OFL-1.1",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "this software is provided as is without any express or implied warranty": "Zlib",
}
#: SPDX identifiers that expressions may name: families of versions and variants, then single ones.
IDENTIFIER = re.compile(r"""
    (?: (?:AFL|AGPL|APSL|Apache|Artistic|CDDL|CECILL|CPL|EPL|EUPL|GFDL|GPL|LGPL|LPPL|MPL|NPL|OFL|OLDAP|OSL|PHP|ZPL)
        -[0-9.]+ (?:-only|-or-later|-invariants.*|-no-invariants.*|-no-copyleft-exception|-Perl|-cl8|-RFN|-no-RFN)? \+?
    | BSD-[0-4]-Clause (?:-[A-Za-z-]+)?
    | CC-BY (?:-NC)? (?:-ND|-SA)? -[1-4]\.[05] (?:-[A-Z]{2,3})?
    | MIT (?:-0|-CMU|-Modern-Variant|-enna|-feh|-open-group)?
    | 0BSD | BlueOak-1\.0\.0 | BSL-1\.0 | BUSL-1\.1 | CC-PDDC | CC0-1\.0 | curl | FTL | HPND | ICU | IJG | IPL-1\.0 | ISC | JSON
    | Libpng | MS-PL | MS-RL | MulanPSL-[12]\.0 | NCSA | ODbL-1\.0 | ODC-By-1\.0 | OpenSSL | PDDL-1\.0 | PostgreSQL | PSF-2\.0
    | Python-2\.0(?:\.1)? | QPL-1\.0 | Ruby | SSPL-1\.0 | Unicode-3\.0 | Unicode-DFS-201[56] | Unlicense | UPL-1\.0 | Vim | W3C
    | WTFPL | X11 | Zlib
    | (?:DocumentRef-[A-Za-z0-9.-]+:)? LicenseRef-[A-Za-z0-9.-]+ )""", re.VERBOSE | re.IGNORECASE)
EXCEPTION = re.compile(r"[a-z0-9.-]*exception[a-z0-9.-]*|Linux-syscall-note|AdditionRef-[a-z0-9.-]+", re.IGNORECASE)
TAGS = ("spdx-license-identifier:", "license-expression:")
#: Licences that ask for no more than attribution.
PERMISSIVE = frozenset({
    "0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsl-1.0", "cc-by-4.0", "cc0-1.0",
    "isc", "mit", "unlicense", "zlib",
})
_BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+:-]+)")

# A-Z become small, every other ASCII sign but digits and small letters becomes a blank.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                  for c in range(256))


def is_listed(name: str, after_with: bool) -> bool:
    """Whether a name is a known licence, or a known exception after ``WITH``."""
    return bool((EXCEPTION if after_with else IDENTIFIER).fullmatch(name))


def to_postfix(text: str, start: int = 0, accept: Callable[[str, bool], bool] = lambda name, after_with: True) -> list[str]:
    """Read the licence expression at ``start`` into postfix order.

    Reading ends at the line's end or at the first token that cannot follow, such as a
    name that ``accept`` refuses; an operator without a right side and an open bracket
    are dropped. Stops at a name's end belong to the sentence around it.
    """
    out: list[str] = []
    waiting: list[str] = []
    want_name = True
    while match := _TOKEN.match(text, start):
        token, low = match[1], match[1].lower()
        if want_name:
            if token == "(":
                waiting.append(token)
            elif token == ")" or low in _BINDING:
                break
            else:
                name = token.rstrip(".:-")
                if not name or not accept(name, waiting[-1:] == ["with"]):
                    break
                out.append(name)
                want_name = False
                if name != token:
                    break
        elif low in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[low]:
                out.append(waiting.pop())
            waiting.append(low)
            want_name = True
        elif token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
        start = match.end()
    while want_name and waiting:
        if waiting.pop() != "(":
            break
    return out + [w for w in reversed(waiting) if w != "("] if out else []


def evaluate(postfix: list[str], permissive: frozenset[str] = PERMISSIVE) -> tuple[list[str], bool]:
    """Licence names of an expression, and whether some choice it leaves is permissive.

    ``AND`` needs both sides, ``OR`` one; an exception after ``WITH`` adds its name
    and leaves the verdict of its licence.
    """
    names, values = [], []
    for token in postfix:
        if token in _BINDING:
            right, left = values.pop(), values.pop()
            values.append(left and right if token == "and" else left or right if token == "or" else left)
        else:
            names.append(token)
            values.append(token.lower() in permissive)
    return names, bool(values) and values[-1]


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase in BASE_PHRASES.keys() | LICENCE_PHRASES.keys():
        phrases.add_word(f" {phrase} ", phrase)
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan_text(text: str) -> dict:
    """Licence statements of one text; see :func:`scan_licences` for the fields."""
    phrases, tags = _automata()
    words = text.encode().translate(_TO_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    places, base, named = [], set(), set()
    word, seen = 0, 0
    for end, phrase in phrases.iter(line):
        word += line.count(" ", seen, end)
        seen = end
        if phrase in BASE_PHRASES:
            places.append(word - phrase.count(" ") - 1)
            base.add(BASE_PHRASES[phrase])
        if phrase in LICENCE_PHRASES:
            named.add(LICENCE_PHRASES[phrase])
    verdicts = []
    for end, _ in tags.iter(text.lower() if text.isascii() else _lower_ascii(text)):
        names, free = evaluate(to_postfix(text, end + 1, is_listed))
        if names:
            verdicts.append(free)
            named.update(names)
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | named)),
        "score": 1.0 if verdicts else 0.9 if named else 0.5 if base else 0.0,
        "permissive": all(verdicts) if verdicts else None,
    }


def _lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def scan_licences(docs: DataFrame) -> DataFrame:
    """Scan the whole ``text`` of every row; a null text counts as empty. Each row is
    judged by itself, repeated ones too, and other columns are left out.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where (in words
    from 0) the phrases of ``BASE_PHRASES`` stand; ``labels`` adds the licences that
    notices and tagged expressions name. ``score`` is the strength of the evidence:
    1 for a tagged expression, 0.9 for a named licence, 0.5 for a general phrase,
    else 0. ``permissive`` is null without an expression, else whether all of them
    permit free reuse.
    """
    fields = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
              "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "permissive": pa.bool_()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                found = [scan_text(t or "") for t in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *(pa.array([f[k] for f in found], t) for k, t in fields.items())],
                    names=["doc_id", *fields])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_id}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double, permissive boolean")
