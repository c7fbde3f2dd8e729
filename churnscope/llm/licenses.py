"""License scan: identifier tags, notice phrases and licence expressions.

One Aho-Corasick automaton over plain words finds notice phrases and the
``SPDX-License-Identifier`` tag.  The expression after a tag is evaluated by
a shunting-yard parser with AND, OR, WITH and brackets.  ``score`` says how
freely the text may be reused, from 0 (reserved) to 1 (permissive): OR takes
the freer side, AND and several notices the stricter one.

Defined results: NULL and wordless texts have no notice; without a notice the
score is 0.5; an expression that cannot be parsed adds the label
``spdx-invalid`` and scores 0.5.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from churnscope.llm.texts import map_texts, plain_words

# Notice phrases in plain words and the label each stands for.
NOTICE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"

# How freely text under a licence family may be reused; the longest matching start wins.
REUSE = {
    "public-domain": 1.0, "unlicense": 1.0, "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0,
    "cc-by": 0.9, "cc-by-sa": 0.6, "mpl": 0.6, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "reserved": 0.0,
}
UNKNOWN_REUSE = 0.5

NOTICES = StructType([
    StructField("n_words", LongType()),
    StructField("phrase_starts", ArrayType(LongType())),
    StructField("phrases", ArrayType(StringType())),
    StructField("expressions", ArrayType(StringType())),
    StructField("labels", ArrayType(StringType())),
    StructField("allowed", BooleanType()),
    StructField("score", DoubleType()),
])

_TAG_TEXT = re.compile(r"spdx[^0-9a-z\n]+license[^0-9a-z\n]+identifier\s*:?[ \t]*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def reuse_of(licence: str) -> float:
    """Reuse value of one licence id by its family; unknown ids get the middle value."""
    known = [k for k in REUSE if licence == k or licence.startswith(k + "-")]
    return REUSE[max(known, key=len)] if known else UNKNOWN_REUSE


def evaluate_expression(text: str) -> tuple[float, set[str]] | None:
    """Reuse value and licence ids of an expression; None if it cannot be parsed.

    Reading stops at the first token that can only be prose after a complete
    expression (``MIT see below`` reads as ``MIT``).
    """
    values: list[tuple[float, set[str]]] = []
    operators: list[str] = []
    want_operand = True

    def apply() -> None:
        op = operators.pop()
        (right, ids_r), (left, ids_l) = values.pop(), values.pop()
        if op == "with":    # an exception only widens what its licence allows
            values.append((min(1.0, left + 0.2), ids_l))
        else:
            values.append(((max if op == "or" else min)(left, right), ids_l | ids_r))

    for token in _TOKEN.findall(text):
        word = token.lower()
        if want_operand:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _PRECEDENCE:
                return None
            else:
                values.append((reuse_of(word), {word}))
                want_operand = False
        elif word in _PRECEDENCE:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            want_operand = True
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        else:
            break
    while operators and operators[-1] != "(":
        if want_operand:
            return None
        apply()
    return values[0] if len(values) == 1 and not operators and not want_operand else None


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None,
                  min_score: float = 0.3, carry: list[str] | None = None) -> DataFrame:
    """Add each document's licence notices: the columns of ``NOTICES``.

    ``phrase_starts`` and ``phrases`` list every place of a phrase in word
    order, ``labels`` the distinct labels of phrases and expressions, and
    ``allowed`` whether the score reaches ``min_score``.  Phrases inside a
    longer one are listed but do not score ("lesser general public license").
    """
    wanted = dict(NOTICE_PHRASES if phrases is None else phrases)

    def start():
        automaton = ahocorasick.Automaton()
        for phrase in [*wanted, TAG]:
            automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, phrase))
        automaton.make_automaton()

        def scan_one(text: str | None):
            words = plain_words(text)
            line = b" " + b" ".join(words) + b" "
            found = list(automaton.iter(line.decode("latin-1")))
            if not found:
                return len(words), [], [], [], [], True, UNKNOWN_REUSE
            gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            ends = np.searchsorted(gaps, [at for at, _ in found]).tolist()
            places = sorted((end - n, n, phrase) for end, (_, (n, phrase)) in zip(ends, found) if phrase in wanted)
            longest_from = {start: n for start, n, _ in places}
            longest_to: dict[int, int] = {}
            for start, n, _ in places:
                longest_to[start + n] = max(n, longest_to.get(start + n, 0))
            labels = {wanted[phrase] for _, _, phrase in places}
            values = [reuse_of(wanted[phrase]) for start, n, phrase in places
                      if n == longest_from[start] == longest_to[start + n]]
            expressions = []
            if any(phrase == TAG for _, (_, phrase) in found):
                for expression in _TAG_TEXT.findall(text):
                    expressions.append(expression.strip())
                    value, ids = evaluate_expression(expression) or (UNKNOWN_REUSE, {"spdx-invalid"})
                    values.append(value)
                    labels |= ids
            score = min(values, default=UNKNOWN_REUSE)
            return (len(words), [start for start, _, _ in places], [phrase for _, _, phrase in places], expressions,
                    sorted(labels), score >= min_score, score)

        return lambda texts: list(zip(*map(scan_one, texts))) or [[] for _ in NOTICES]

    return map_texts(docs, text_col, NOTICES, start, carry)
