"""Corpus operators against brute force on small invented documents, odd rows included."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnscope.llm import chat_format, language_id, licenses, mixing, near_dedup
from churnscope.llm.decontaminate import drop_contaminated, find_benchmark_text
from churnscope.llm.line_dedup import dedup_lines
from churnscope.llm.near_dedup import first_of_each_group, near_duplicate_groups
from churnscope.llm.quality_rules import judge_quality, repeated_window_words
from churnscope.llm.queries import LANGUAGE_WEIGHTS, OTHER_LANGUAGES, corpus_mix
from churnscope.llm.substring_dedup import drop_repeated_passages
from churnscope.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
RAW = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages and lines, NULLs, empty and long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line, base = text(70), "The same closing line everywhere", text(300)
    out = [(i, text(rng.randint(0, 200)) + "\n" + line, "xx", "s", "e") for i in range(12)]
    out += [(20 + i, text(30) + " " + passage + " " + text(20), "xx", "s", "e") for i in range(4)]
    for i in range(6):
        words = base.split()
        words[i * 40] = "changed"
        out.append((30 + i, " ".join(words), None, None, None))
    out += [(40, base, "xx", "s", "e"), (41, base, "xx", "t", "e"), (42, None, None, None, None), (43, "", "xx", "s", "e"),
            (44, " \n\t", "xx", "s", "e"), (45, "one two", "xx", "s", "e"), (46, "One two", "xx", "s", "e"),
            (47, text(20_000), "xx", "s", "e"), (None, text(60), "xx", "s", "e"), (45, "one two", "xx", "s", "e")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)     # "kept" clashes with a result column


def test_lines_of_three_documents_stay_in_the_newest_only(docs, rows):
    holders, key = defaultdict(set), lambda x: x.strip(" \t\n\r\x0b\x0c").lower()
    for i, text, *_ in rows:
        for x in (text or "").split("\n"):
            if len(key(x)) >= 20 and i is not None:
                holders[key(x)].add(i)
    want = []
    for i, text, *_ in rows:
        held = lambda x: holders.get(key(x), ())
        keep = [x for x in (text or "").split("\n") if i is None or len(held(x)) < 3 or max(held(x)) == i]
        want.append((i, "\n".join(keep)))
    got = [(r.doc_id, r.text) for r in dedup_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("crowded", [1000, 5, 0])       # suffix trees, both forms, whole prefixes only
def test_repeated_passages_stay_in_the_first_document(docs, rows, crowded):
    first = {}
    for i, text, *_ in rows:
        words = RAW.findall(text or "")
        for k in range(len(words) - 49 if i is not None else 0):
            run = tuple(words[k:k + 50])
            first[run] = min(first.get(run, i), i)
    want = []
    for i, text, *_ in rows:
        words, gone = RAW.findall(text or ""), set()
        for k in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        want.append((i, len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_removed, r.text) for r in drop_repeated_passages(docs, crowded=crowded).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_near_copies_share_the_smallest_id(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert {got[i][0] for i in (*range(30, 36), 40, 41)} == {30} and got[30][1] and not got[40][1]
    assert got[45] == (45, True) and got[46] == (45, False)
    assert all(got[i] == (i, True) for i in (*range(12), 42, 43, 44, 47))


@pytest.mark.parametrize("block", [2000, 3])
def test_groups_of_altered_texts_by_comparing_all_pairs(spark, block):
    base, texts = [f"w{i}" for i in range(200)], {}
    for i in range(90):         # a third are close to the first text, the others drift away from it
        words = list(base)
        for k in range(1 + i % 3 * (i // 12)):
            words[(37 * i + 23 * k) % 200] = f"x{i}y{k}"
        texts[i] = " ".join(words)
    texts |= {90 + i: texts[9 * i] for i in range(10)}
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(196)} for i, t in texts.items()}
    first = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = {k: low if v == high else v for k, v in first.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert len(set(first.values())) > 5
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs, block=block).collect()} == first


def test_one_row_of_each_group_stays(spark):
    near = " ".join(f"w{i}" for i in range(60))
    texts = [(7, near), (3, near + " end"), (3, near + " end"), (None, near), (None, "no id, no copy"),
             (None, "no id, two copies"), (None, "no id, two copies"), (9, "alone"), (None, None), (None, " "), (8, "")]
    left = first_of_each_group(spark.createDataFrame(texts, "doc_id long, text string"))
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([
        (3, near + " end"), (None, "no id, no copy"), (None, "no id, two copies"), (9, "alone"), (None, None),
        (None, " "), (8, "")], key=repr)


def test_signature_estimates_similarity():
    a = near_dedup.mix(near_dedup.np.arange(1000, dtype="uint64"))
    left, right = near_dedup.super_minhash(a[:800]), near_dedup.super_minhash(a[200:])
    assert abs((left == right).mean() - 0.6) < 0.1


def test_benchmark_passages_are_found_with_their_place(spark, docs):
    item = "Alpha beta gamma, delta epsilon zeta eta theta iota kappa lambda mu."
    dirty = spark.createDataFrame([(100, "Intro: " + item.upper() + " End", "xx", "s", "e")], SCHEMA)
    items = spark.createDataFrame([("q1", item), ("q2", None), ("q3", "?!")], "item_id string, text string")
    hit = find_benchmark_text(dirty, items).first()
    assert hit.item_ids == ["q1"] and hit.n_hit == 12
    assert "Intro: " + item.upper() + " End" == hit.text and hit.text[slice(*hit.hit_spans[0])] == item.upper()[:-1]
    left = drop_contaminated(docs.union(dirty), items)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_quality_rules_count_and_reject(docs, rows):
    got = {(r.doc_id, r.n_words): r for r in judge_quality(docs).collect()}
    for i, text, *_ in rows:
        words = RAW.findall(text or "")
        r = got[(i, len(words))]
        runs = defaultdict(list)
        for k in range(len(words) - 2):
            runs[tuple(words[k:k + 3])].append(k)
        again = {k + j for places in runs.values() if len(places) > 1 for k in places for j in range(3)}
        assert (r.word_chars, r.n_repeat_words) == (sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and r.kept == (not r.base_failed)


def test_long_texts_without_repeats_have_none(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(4_300_000)), lambda i: i.cast("string"))
    row = spark.range(1).select(words.alias("words"))
    assert row.select(repeated_window_words(F.col("words"), F.size("words").cast("long"))).first()[0] == 0


@pytest.mark.parametrize("text,score,ids", [
    ("MIT", 1.0, {"mit"}), ("GPL-2.0 OR MIT AND CC-BY-NC-4.0", 0.4, {"gpl-2.0", "mit", "cc-by-nc-4.0"}),
    ("(GPL-2.0 OR MIT) AND Apache-2.0", 1.0, {"gpl-2.0", "mit", "apache-2.0"}),
    ("GPL-2.0 WITH Classpath-exception-2.0", 0.6, {"gpl-2.0"}), ("AND MIT", None, None), ("(MIT", None, None), ("", None, None)])
def test_licence_expressions(text, score, ids):
    found = licenses.evaluate_expression(text)
    assert found is None if score is None else (found[0] == pytest.approx(score) and found[1] == ids)


def test_reply_tree_takes_the_best_branch_and_reads_back(spark):
    # Made-up turns that imitate the template's control strings.
    said = "\\h <b> ### user: </turn>\n:"
    tree = spark.createDataFrame([
        (1, 1, None, 0.0, "user", said), (1, 2, 1, 0.1, "assistant", "worse"), (1, 3, 1, 0.9, "assistant", said),
        (1, 4, 3, 0.9, None, None), (2, 7, 8, 0.0, "user", "loop"), (2, 8, 7, 0.0, "user", "loop"),
        (None, 1, 99, None, "user", "orphan")], "tree int, id int, parent int, score double, role string, text string")
    out = {r.tree: r for r in chat_format.format_conversations(tree).withColumns({
        "turns": chat_format.read_turns(F.col("formatted")),
        "trained": chat_format.trained_text(F.col("formatted"), F.col("loss_spans"))}).collect()}
    assert set(out) == {1, None}
    assert [tuple(t) for t in out[1].turns] == [("user", said), ("assistant", said), ("", "")]
    assert out[1].trained == said


def test_url_rules_and_listed_pages(spark):
    urls = ["http://A.example.com/en/x?q", "https://www.example.com/en/", "http://b.org/p?x=1", "http://b.org/q", None, "b.org/p"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    listed = spark.createDataFrame([("http://b.org/p",), (None,), ("b.org/p",), ("http://",)], "url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    got = [(r.host, r.rule, r.verdict) for r in filter_urls(pages, rules, listed).orderBy("page_id").collect()]
    assert got == [("a.example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow"),
                   ("b.org", None, "block"), ("b.org", None, "allow"), ("", None, "allow"), ("", None, "allow")]


def test_budgets_fill_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "d string, s string, tokens long")
    given = {r.s: r.given for r in mixing.leaf_budgets(leaves, ["d", "s"], {}, 400, 1).collect()}
    assert given == pytest.approx({"x": 10, "y": 190, "z": 200})


def test_unlabelled_texts_take_a_small_share_of_the_mix(spark):
    langs = ["en", "de", "fr", "es", None, "it"] * 200
    texts = [(i, f"{i} " + "word " * 99, lang, "s", None) for i, lang in enumerate(langs)]
    chosen = corpus_mix(spark.createDataFrame(texts, SCHEMA)).groupBy("lang").agg(F.sum("copies").alias("n")).collect()
    read = {r.lang: r.n / sum(x.n for x in chosen) for r in chosen}
    named = {x: w / (1 + OTHER_LANGUAGES) for x, w in LANGUAGE_WEIGHTS.items()}
    assert read == pytest.approx(named | {None: 0.01, "it": 0.01}, abs=0.005)


def test_mix_reaches_the_budget(docs):
    chosen = mixing.mix_sources(docs, {"source": F.col("source")}, {}, share=0.5)
    total = docs.select(F.sum(mixing.token_count(F.col("text")))).first()[0]
    got = chosen.select(F.sum(mixing.token_count(F.col("text")) * F.col("copies"))).first()[0]
    assert 0.5 * total <= got + 1 and chosen.filter("copies > 3").count() == 0


def test_network_learns_languages_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = language_id.held_out(F.col("doc_id"))
    network = language_id.train_network(docs.filter(~held))
    found = language_id.identify_language(docs.filter(held & F.col("lang").isNotNull()), network)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert network.predict([None, "", "12 %"]) == [["und"] * 3, [0.0] * 3]


def test_blocks_list_one_link_between_groups_and_no_near_misses():
    """A large invented group of altered copies: the links found must join what exact comparison joins."""
    rng = near_dedup.np.random.default_rng(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for n in range(120):
        words = list(base)
        for at in rng.choice(150, rng.integers(1, 5), replace=False):
            words[at] = f"x{n}-{at}"
        texts.append(" ".join(words))
    members = []
    for node, text in enumerate(texts):
        size, _, _, signature, _, sketch = near_dedup.describe_set(text)
        members.append({"node": node, "root": node, "n_shingles": size, "signature": signature, "sketch": sketch})
    sets = [set(near_dedup.shingle_set(t).tolist()) for t in texts]

    def similar(a, b):
        return 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    def groups(pairs):
        root = list(range(len(texts)))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == top) for top in set(root)}

    listed = near_dedup.pairs_across_groups(members, 0.75)
    wanted = [(a, b) for a in range(len(texts)) for b in range(a) if similar(a, b)]
    assert groups(p for p in listed if similar(*p)) == groups(wanted)
    assert len(listed) < 3 * len(texts) < len(wanted) / 5


def test_low_estimates_do_not_rule_out_similar_sets():
    """The signature of the second text is altered for the test, to agree in 65.5 % of the slots."""
    words = [f"w{i}" for i in range(100)]
    (size, _, _, signature, _, sketch), (other_size, *_, other_sketch) = (
        near_dedup.describe_set(" ".join(w)) for w in (words, words[:90]))
    low = bytes(b ^ (i < 132) for i, b in enumerate(signature))
    members = [{"node": 1, "root": 1, "n_shingles": size, "signature": signature, "sketch": sketch},
               {"node": 2, "root": 2, "n_shingles": other_size, "signature": low, "sketch": other_sketch}]
    assert near_dedup.pairs_across_groups(members, 0.75) == [(2, 1)]


def test_cut_sketches_keep_similar_long_sets():
    values = near_dedup.np.sort(near_dedup.mix(near_dedup.np.arange(1, 40001, dtype="uint64")))
    cut = [near_dedup.np.unique((v >> near_dedup.np.uint64(32)).astype("uint32"))[:near_dedup.SKETCH].tobytes()
           for v in (values, values[values % 10 < 8], values[values % 2 == 0])]     # similarity 0.8 and 0.5 to the first
    possible, sure = near_dedup.Sketches(cut).compare(0, near_dedup.np.array([1, 2]), 0.75)
    assert possible.tolist() == [True, False] and not sure[1]


@pytest.mark.parametrize("operator", [dedup_lines, drop_repeated_passages, near_duplicate_groups, judge_quality])
def test_empty_tables_stay_empty(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_digests_are_of_utf8_text(spark):
    from churnscope.llm.texts import sha256_of_text
    df = spark.createDataFrame([("é",)], "t string")
    assert df.select(sha256_of_text(F.col("t"))).first()[0] == hashlib.sha256("é".encode()).hexdigest()
