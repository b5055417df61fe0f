"""Licence scans: notice phrases and identifier tags in texts, and what they allow together.

One Aho-Corasick automaton finds all phrases in a text's words. After a tag such as
``SPDX-License-Identifier:`` stands an expression; a shunting-yard parser reads its
``and``, ``or``, ``with`` and brackets and works out how much it restricts reuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.byte_text import text_chunks

#: Phrases whose every place is reported, and what they say.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that name a licence more closely.
NOTICES = {
    "apache license": "apache",
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

#: Words that come before a licence expression.
TAGS = ("spdx license identifier", "license expression")

#: How much a licence restricts reuse, by the beginning of its name: the longest that fits counts.
RESTRICTION = {
    "": 0.5,
    "0bsd": 0.0,
    "agpl": 0.7,
    "apache": 0.1,
    "bsd": 0.1,
    "cc-by": 0.2,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "cc-by-sa": 0.4,
    "cc0": 0.0,
    "gpl": 0.6,
    "isc": 0.1,
    "lgpl": 0.4,
    "mit": 0.1,
    "mpl": 0.3,
    "public-domain": 0.0,
    "reserved": 1.0,
    "unlicense": 0.0,
}
#: What is left of a licence's restriction under an exception ("with").
EXCEPTION_SHARE = 0.5

#: Operators of expressions; a higher number binds closer.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_BEFORE = re.compile(rb"[ \t:=\"']*")


def restriction(licence: str) -> float:
    """How much a licence restricts reuse, from 0 (free) to 1 (all rights reserved)."""
    name = licence.lower()
    return RESTRICTION[max((p for p in RESTRICTION if name.startswith(p)), key=len)]


def postfix(text: bytes) -> list[str]:
    """The longest licence expression that ``text`` begins with, in postfix order; operators are lower-case.

    An expression ends at its line's end, or where none of its kind can go on.
    An unclosed bracket, or an operator without a right side, ends it before that
    operator or bracket.
    """
    output, held, best, at = [], [], [], 0
    wants_name = True
    while found := _TOKEN.match(text, at):
        token, at = found[1].decode(), found.end()
        operator = token.lower()
        if wants_name and token == "(":
            held.append(token)
        elif wants_name and operator not in PRECEDENCE and token != ")":
            output.append(token)
            wants_name = False
        elif not wants_name and token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                output.append(top)
        elif not wants_name and operator in PRECEDENCE:
            while held and PRECEDENCE.get(held[-1], 0) >= PRECEDENCE[operator]:
                output.append(held.pop())
            held.append(operator)
            wants_name = True
        else:
            break
        if not wants_name and "(" not in held:
            best = output + held[::-1]
    return best


def evaluate(expression: list[str]) -> tuple[float, list[str]]:
    """Restriction of a postfix expression, and the licences it names, in lower case.

    Of alternatives the freest counts, of licences that hold together the strictest,
    and an exception takes away a share of its licence's restriction.
    """
    values = []
    for token in expression:
        if token not in PRECEDENCE:
            values.append((restriction(token), [token.lower()]))
            continue
        (right, more), (left, names) = values.pop(), values.pop()
        if token == "with":
            values.append((left * EXCEPTION_SHARE, names))
        else:
            values.append(((min if token == "or" else max)(left, right), names + more))
    return values[0] if values else (0.0, [])


class Words:
    """The words of a run of texts, lower-cased and one byte apart, with a line end after each text."""

    _lower = np.arange(256, dtype=np.uint8)
    _lower[65:91] += 32
    _inside = np.ones(256, bool)
    _inside[:48] = _inside[58:97] = _inside[123:128] = False

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """``data`` holds texts that each end with a line end of their own."""
        lower = self._lower[data]
        inside = self._inside[lower]
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        kept[offsets[1:] - 1] = True
        spaced = np.where(inside, lower, np.uint8(32))
        spaced[offsets[1:] - 1] = 10
        self.source = np.flatnonzero(kept)
        self.text = spaced[kept].tobytes().decode("latin-1")
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        #: First byte of every word, and the number of words before every text.
        self.starts = np.flatnonzero(starts)
        self.before = np.searchsorted(self.starts, offsets)

    def places(self, automaton) -> Iterator[tuple[int, str]]:
        """Every phrase as (place of its first word among all words, phrase)."""
        text, found = self.text, []
        for last, phrase in automaton.iter(text):
            first = last - len(phrase) + 1
            if text[last + 1] in " \n" and (first == 0 or text[first - 1] in " \n"):
                found.append((first, phrase))
        words = np.searchsorted(self.starts, self.source[[first for first, _ in found]]) if found else []
        return zip(map(int, words), [phrase for _, phrase in found])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id, n_words, places, licences, expressions, restriction``.

    Words are runs of ASCII letters and digits and of characters outside ASCII, with
    A-Z lower-cased. ``places`` has (word, label) for every place of one of ``phrases``,
    in order, words counted from 0. ``licences`` are all labels of phrases, notices and
    tagged expressions, each once and sorted; ``expressions`` the tagged expressions in
    postfix order. ``restriction`` is that of the strictest notice or expression.

    NULL and empty texts have no words and nothing else; texts of any length are read
    whole. Repeated rows each give a row, an empty table gives none, and other columns
    are ignored.
    """
    labels = {**notices, **phrases}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for phrase in {*labels, *TAGS}:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        for batch in batches:
            text = batch.column(1).cast(pa.large_string()).fill_null("")
            ended = pc.binary_join_element_wise(text, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
            for first, last, data, offsets in text_chunks(ended):
                words, n = Words(data, offsets), last - first
                places, names, expressions, score = [[] for _ in range(n)], [set() for _ in range(n)], [[] for _ in range(n)], [0.0] * n
                for word, phrase in words.places(automaton):
                    i = int(np.searchsorted(words.before, word, "right")) - 1
                    if phrase in phrases:
                        places[i].append({"word": word - int(words.before[i]), "label": phrases[phrase]})
                    if phrase in TAGS:
                        # The expression begins after the tag's last word.
                        tag_end = words.starts[word + phrase.count(" ")] + len(phrase.split(" ")[-1])
                        line = data[tag_end:offsets[i + 1]].tobytes().split(b"\n", 1)[0]
                        expression = postfix(line[_BEFORE.match(line).end():])
                        strictness, named = evaluate(expression)
                        expressions[i] += [" ".join(expression)] if expression else []
                    else:
                        strictness, named = restriction(labels[phrase]), [labels[phrase]]
                    names[i].update(named)
                    score[i] = max(score[i], strictness)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(words.before), pa.int64()),
                     pa.array([sorted(p, key=lambda x: x["word"]) for p in places],
                              pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                     pa.array([sorted(s) for s in names], pa.list_(pa.string())),
                     pa.array(expressions, pa.list_(pa.string())), pa.array(score)],
                    ["doc_id", "n_words", "places", "licences", "expressions", "restriction"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(
        run, f"doc_id {dict(source.dtypes)['doc_id']}, n_words long, places array<struct<word: long, label: string>>, "
             "licences array<string>, expressions array<string>, restriction double")
