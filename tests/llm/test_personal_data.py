"""Personal data: fixed forms against plain regular expressions, and what contexts reveal.  All data are invented."""

import random
import re

import pytest

from churnscope.llm.personal_data import find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def fixed(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = [None, "", "é🙂 me@x.example.com_you@y.example.org 1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255",
            "4111 1111 1111 1111 4111-1111-1111-1111, 41111111111111111111 4111  1111", "+1 (743) 555-3824 +12 +1234567890123456 ++49 30 123456-",
            "a@b c@d.e@f.g %%@x.yy .@-.-", "9" * 30000 + " " + "a" * 30000 + "@", "1-" * 3000]
    return made + ["".join(rng.choices("0123456789.@+- ()ab,é\n", k=rng.randint(1, 300))) for _ in range(400)]


def test_fixed_forms_equal_plain_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[2], None), (2, texts[2], None)],
                                 "doc_id long, text string, spans string")
    found = find_personal_data(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        assert [tuple(s) for s in r.base_spans] == fixed(r.text)
        assert set(map(tuple, r.base_spans)) <= set(map(tuple, r.spans))


def test_contexts_reveal_unseen_numbers(spark):
    numbers = [f"+1 (743) 555-{1000 + i}" for i in range(6)]
    texts = [f"Hello, please phone me: {n} or write." for n in numbers] * 2
    texts += ["You can phone me: 555-7788 today.", "See version 2.0.1 of it.", "The order number 555-7788 is late."]
    texts += [f"The order number {i * 7919} is late." for i in range(20)]
    found = {r.text: [(k, r.text[a:b]) for k, a, b in r.spans]
             for r in find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found[texts[0]] == [("phone", numbers[0])]
    assert found["You can phone me: 555-7788 today."] == [("phone", "555-7788")]
    assert not any(found[t] for t in texts if t.startswith(("See", "The order")))


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
