"""Operators over whole tables: copies, benchmark items, archives, URLs and packing."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from orderlens.llm import components, decontamination, jaccard_join, packing, url_filter, warc


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_link_groups_match_brute_force(spark):
    random.seed(4)
    words = [f"w{k}" for k in range(400)]
    base = [random.choice(words) for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " "), (3, "Too few"), (4, "too FEW"), (5, "word " * 9_000), (6, "word " * 5)]
    for i in range(7, 400):
        text = list(base) if i % 3 == 0 else [random.choice(words) for _ in range(random.randint(0, 40))] + base[:15]
        if i % 3 == 1 and rows[-1][1]:
            text = rows[random.randrange(7, len(rows))][1].split() if len(rows) > 7 else text
        for _ in range(random.randint(0, 3)):
            text[random.randrange(len(text))] = random.choice(words)
        rows.append((i, " ".join(text)))
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_groups(df, "text", "doc_id").collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard_join.one_of_each_group(df, "text", "doc_id")
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert jaccard_join.link_groups(df.limit(0), "text", "doc_id").count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(5, 5), (100, 90), (90, 95)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(10, 61), 10), 90: 90, 95: 90, 100: 90}


def test_edited_items_are_found(spark):
    """Filler and items are invented words; items appear with up to 2 of 25 words changed, added or missing."""
    random.seed(6)
    filler, own = [f"f{k}" for k in range(300)], [f"b{k}" for k in range(300)]
    items = [(k, " ".join(random.choice(own) for _ in range(25))) for k in range(20)] + [(98, None), (99, " .")]
    rows, planted = [(1000, None, 0), (1001, "", 0)], set()
    for i in range(200):
        text = [random.choice(filler) for _ in range(80)]
        if i % 2:
            item = items[i % 20][1].split()
            for _ in range(i % 3):
                at = random.randrange(len(item))
                item[at:at + random.randint(0, 1)] = random.choice(([], ["changed"]))
            text[i % 80:i % 80] = item
            planted.add((i, i % 20))
        rows.append((i, " ".join(text).title(), 0))
    df = spark.createDataFrame(rows, "doc_id long, text string, edits int")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(df, "text", table, "item_id", "text").collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    clean = decontamination.without_items(df, "text", table, "text")
    assert clean.columns == df.columns and {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in found}
    assert decontamination.find_items(df, "text", table.limit(0), "item_id", "text").count() == 0


def test_items_after_words_of_other_items_are_found(spark):
    """Invented words: the pairs before an item, and the one that leads to it, occur in other items too."""
    long, middle, short = ([f"{c}{k}" for k in range(n)] for c, n in (("a", 30), ("b", 15), ("c", 4)))
    items = [long, middle, short, long[12:24], ["a9", "b0", "e0", "e1", "a9", "c0", "e2", "e3"]]
    texts = [["x", *long[:10], *middle, "y"], ["x", *long[:10], *short, "y"], ["x", *long, "y"], ["x", *long[:10], "y"]]
    df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.edits)
             for r in decontamination.find_items(df, "text", table, "item_id", "text").collect()}
    assert found == {(0, 1, 11, 0), (1, 2, 11, 0), (2, 0, 1, 0), (2, 3, 13, 0)}
    for at_once in (1, 2, 5_000):
        clean = decontamination.without_items(df, "text", table, "text", items_at_once=at_once)
        assert [r.doc_id for r in clean.collect()] == [3]


def test_archives_return_what_was_written(spark, out_dir):
    """Payloads are made up to hold record boundaries, line ends at their edges and long repeats."""
    long_one = "".join(random.Random(1).choices("abcé\r\n<>", k=150_000))
    payloads = [long_one, long_one, None, "", "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nb", "\r\n" * 200, "x" * 99, "x" * 99,
                "y" * 100 + "\r\n\r", "y" * 100 + "\r\n\r"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\r\n", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string").repartition(3)
    warc.write_archives(warc.with_revisits(pages, "page_id", "html"), out_dir + "/w", "page_id", "url", "html")
    got = {int(r.record_id): r for r in warc.read_records(spark, out_dir + "/w").collect()}
    assert len(got) == len(payloads)
    for i, payload in enumerate(payloads):
        body = (payload or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert {i: int(r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {1: 0, 9: 8}


def test_archive_segments_and_repeated_rows(spark, out_dir):
    """The last segment of a long payload states the length of all; rows may repeat, and columns may clash."""
    long_one = "é" * 150_000
    pages = spark.createDataFrame([(1, "u", long_one, "x"), (2, "u", "y" * 100, "x"), (3, "u", "y" * 100, "x"), (3, "u", "y" * 100, "x"), (3, "u", "other", "x")],
                                  "page_id long, url string, html string, refers_to string")
    records = warc.with_revisits(pages, "page_id", "html")
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in records.drop("html").collect()) == [
        (1, "response", None), (2, "response", None), (3, "response", None), (3, "revisit", 2), (3, "revisit", 2)]
    warc.write_archives(records.where("page_id = 1"), out_dir + "/w", "page_id", "url", "html")
    raw = "".join(r[0] for r in spark.read.text(out_dir + "/w", wholetext=True).collect()).encode()
    blocks = re.findall(rb"Content-Length: (\d+)\r\n\r\n(?!\xc3)|Content-Length: (\d+)\r\n\r\n(?=\xc3)", raw)
    header = raw[raw.index(b"HTTP/1.1"):raw.index("é".encode())]
    assert len(blocks) >= 3 and re.findall(rb"WARC-Segment-Total-Length: (\d+)", raw) == [str(len(header) + 300_000).encode()]
    assert raw.rindex(b"WARC-Segment-Total-Length") > raw.rindex(b"WARC-Segment-Number")


def test_urls(spark):
    labelled = spark.createDataFrame(
        [(f"https://{host}{k}.example.com/{k}", int(host == "casino")) for host in ("casino", "library") for k in range(10)] + [(None, None)],
        "url string, blocked int")
    model = url_filter.train(labelled)
    urls = [None, "no scheme", "https://WWW.Casino77.example.com/x?y", "http://library77.example.com#z", "http://a.b.net/", "http://b.net/en/1",
            "http://b.net", "http://xb.net/en/", "http://", "http://h.org/" + "p" * 50_000]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rules = [("net/", "block"), ("b.net/en/", "allow")]
    got = {r.page_id: r for r in url_filter.filter_urls(df, "url", rules, model).collect()}
    assert [(got[i].host, got[i].path) for i in (0, 1, 2, 3, 6, 8)] == [
        ("", ""), ("", ""), ("www.casino77.example.com", "/x"), ("library77.example.com", ""), ("b.net", ""), ("", "")]
    assert [got[i].rule for i in range(9)] == [None, None, None, None, "net/", "b.net/en/", None, "net/", None]
    assert [got[i].verdict for i in (2, 3, 4, 5, 7)] == ["block", "allow", "block", "allow", "block"]
    with pytest.raises(ValueError):
        url_filter.train(labelled.where("blocked = 1"))


def test_bucket_lengths_are_optimal():
    numbers = np.random.default_rng(2)
    for _ in range(60):
        counts, most = numbers.integers(0, 5, 9), int(numbers.integers(1, 5))
        counts[0] = 0
        used = np.flatnonzero(counts)
        if not len(used):
            continue

        def padded(lengths):
            return sum(counts[n] * min(x for x in lengths if x >= n) for n in used)
        best = min(padded(c) for k in range(1, most + 1) for c in itertools.combinations(used, min(k, len(used))) if c[-1] == used[-1])
        assert padded(packing.bucket_lengths(counts, most)) == best


def test_packing_loses_no_token(spark):
    rows = [(i, i * 7 % 300) for i in range(400)] + [(None, 5), (7, 49), (900, None), (901, 5_000)]
    df = spark.createDataFrame(rows, "doc_id long, n int").selectExpr("*", "'clash' as batch_id")
    packed = packing.pack(df, "doc_id", "n", context=128, buckets=4, budget=1_000).toPandas()
    assert packed.segment_tokens.sum() == sum(n or 0 for _, n in rows)
    assert (packed.segment_tokens <= packed.bucket_length).all() and packed.bucket_length.nunique() <= 4
    assert not packed.duplicated(["batch_id", "batch_row"]).any()
    assert packed.groupby("batch_id").bucket_length.sum().max() <= 1_000
    assert packing.pack(df.limit(0), "doc_id", "n").count() == 0
