"""Corpus operators beyond their size limits, with clashing columns and empty tables, against plain search.

All texts and addresses are invented."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm import queries
from churnscope.llm.decontaminate import drop_contaminated, find_benchmark_text
from churnscope.llm.fill_in_middle import fill_in_middle
from churnscope.llm.language_id import identify_language, train_network
from churnscope.llm.licenses import scan_licenses
from churnscope.llm.line_dedup import dedup_lines
from churnscope.llm.near_dedup import first_of_each_group, near_duplicate_groups
from churnscope.llm.personal_data import find_personal_data
from churnscope.llm.quality_rules import judge_quality
from churnscope.llm.substring_dedup import drop_repeated_passages
from churnscope.llm.url_filter import filter_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda text: re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return {name: spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("documents", "benchmark", "pages")}


@pytest.mark.parametrize("max_bytes", [16 << 20, 200_000])
def test_benchmark_text_by_one_or_several_automata(odd, max_bytes):
    windows = defaultdict(set)
    for item, text in odd["benchmark"].select("item_id", "text").collect():
        words = WORD.findall(lower(text))
        for i in range(max(len(words) - 9, min(1, len(words)))):
            windows[tuple(words[i:i + 10])].add(None if item is None else str(item))
    widths = {len(w) for w in windows}
    found = find_benchmark_text(odd["documents"], odd["benchmark"], max_bytes=max_bytes, carry=["doc_id", "text"])
    for r in found.collect():
        words, hit, ids = WORD.findall(lower(r.text)), set(), set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if (run := tuple(words[i:i + width])) in windows:
                    hit |= set(range(i, i + width))
                    ids |= windows[run]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(i for i in ids if i is not None))
        assert sum(len(WORD.findall(lower(r.text[s.start:s.end]))) for s in r.hit_spans) == len(hit)


@pytest.mark.parametrize("max_filter_bytes", [128 << 20, 40, 0])
def test_verdicts_do_not_depend_on_the_filter_size(odd, max_filter_bytes):
    pages = odd["pages"].select("page_id", "url", F.lit("own").alias("page_rule"))
    listed = queries.littered_pages(odd["pages"])
    address = lambda url: re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    key = lambda m: (lower(m[1]), m[2])
    blocked = {key(address(r.url)) for r in listed.collect() if address(r.url)}
    got = filter_urls(pages, queries.CRAWL_RULES, listed, max_filter_bytes=max_filter_bytes).collect()
    assert len(got) == pages.count() and {r.page_rule for r in got} == {"own"}
    for r in got:
        host, path = key(address(r.url)) if address(r.url) else ("", "")
        fitting = [x for x in queries.CRAWL_RULES if f".{host}".endswith("." + x[:x.index("/")]) and path.startswith(x[x.index("/"):])]
        rule = max(fitting, key=len, default=None)
        verdict = queries.CRAWL_RULES[rule] if rule else "block" if (host, path) in blocked else "allow"
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_licence_phrases_by_plain_search(odd):
    phrases = {tuple(k.split()): v for k, v in queries.REPORTED_PHRASES.items()}
    texts = odd["documents"].select("text").collect()
    found = scan_licenses(odd["documents"], carry=["text"]).collect()
    assert len(found) == len(texts)
    for r in found:
        words = WORD.findall(lower(r.text))
        places = sorted((i, " ".join(p)) for p in phrases for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)
        own = sorted((i, p) for i, p in zip(r.phrase_starts, r.phrases) if p in queries.REPORTED_PHRASES)
        assert own == places and {queries.REPORTED_PHRASES[p] for _, p in places} <= set(r.labels)


def test_lines_common_on_a_host_count_against_its_documents(spark):
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, "\n".join([body(i), "Follow us everywhere and subscribe now"] + (["#*$ same"] * 3)), "a.org", "r") for i in range(40)]
    rows += [(100 + i, "Follow us everywhere and subscribe now " * 1 + "\n" + "Follow us everywhere and subscribe now\n" * 40 + body(0)[:80], "a.org", "r")
             for i in range(30)]
    rows += [(200, body(7) + "\nFollow us everywhere and subscribe now", "b.org", "r")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string, raw_words string")).collect()}
    assert {r.raw_words for r in got.values()} == {"r"}
    assert got[5].n_symbols == 9 and got[5].n_dup_lines == 2 and got[5].kept
    assert "Follow" in got[0].clean_text and "Follow" not in got[5].clean_text and "Follow" in got[200].clean_text
    assert not got[110].kept and got[110].n_left < len(got[110].text)


def test_groups_with_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "x", 1, "y"), (2, text + " more", "x", 1, "y"), (9, "other", "x", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, text_id long, row_text_id string")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.kept, r.doc, r.text_id) for r in got) == [
        (2, 2, True, "x", 1), (5, 2, False, "x", 1), (9, 9, True, "x", 1)]
    assert sorted(r.doc_id for r in first_of_each_group(docs).collect()) == [2, 9]
    assert drop_repeated_passages(docs).where("doc = 'x'").count() == dedup_lines(docs).where("doc = 'x'").count() == 3


def test_empty_tables(spark, odd):
    docs, items, pages = (odd[n].limit(0) for n in ("documents", "benchmark", "pages"))
    assert find_benchmark_text(docs, odd["benchmark"]).count() == 0
    assert drop_contaminated(odd["documents"], items).count() == odd["documents"].count()
    assert filter_urls(pages, queries.CRAWL_RULES, pages.select("url")).count() == 0
    assert filter_urls(odd["pages"], {}, pages.select("url")).where("verdict = 'block'").count() == 0
    assert scan_licenses(docs).count() == queries.corpus_mix(docs).count() == first_of_each_group(docs).count() == 0
    assert identify_language(docs, train_network(odd["documents"])).count() == 0
    assert fill_in_middle(docs).count() == find_personal_data(docs).count() == 0


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, data_root):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    mix = corpus_pipeline.run(spark, f"{data_root}/odd").collect()
    assert 0 < len(mix) <= len(docs) and {r.doc_id for r in mix} <= set(docs)
    worded = [r.text for r in mix if r.text.strip()]        # texts without words have no copies
    assert len(set(worded)) == len(worded)
