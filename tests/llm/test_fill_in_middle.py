"""Rearranged texts: cuts by plain slicing, exact restoration, odd texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm.fill_in_middle import WideCharacters, fill_in_middle, restore

TEXTS = [None, "", "a", "é", "plain words only", "héllo wörld, 漢字 and 🙂🙂 end", "\n\t x", "has <S> inside", "<P", "x<", "S>",
         "🙂" * 50, "ab1cd2", "é" * 3 + "abc" * 2000 + "漢" * 7]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 12)]
    rows += [(500 + i, "".join(rng.choices("abc <é漢🙂PSM>\n", k=rng.randint(0, 60))), None) for i in range(200)]
    return spark.createDataFrame(rows + [(None, "no id here", None), (3, TEXTS[3], "clash")], "doc_id long, text string, form string")


def expected(doc_id, text, unit):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text) if unit == "token" else list(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), out


@pytest.mark.parametrize("unit", ["token", "character"])
def test_cuts_and_restoration(docs, unit):
    done = fill_in_middle(docs, unit=unit).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(done) == docs.count() and {r.form for r in done} == {"plain", "psm", "spm"}
    for r in done:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text, unit)
        assert r.restored == (r.text or "")


def test_places_convert_both_ways():
    text = "aé漢🙂z" * 5
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    for k in range(len(text) + 1):
        assert wide.bytes(k) == len(text[:k].encode()) and wide.characters(wide.bytes(k)) == k


def test_empty_table_and_unknown_unit(spark, docs):
    assert fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="line")
