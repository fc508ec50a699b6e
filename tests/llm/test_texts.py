"""Operators that judge single texts, on small hand-made rows with odd ones among them."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import cross_entropy, importance, quality_rules, token_counts, toxicity, totals
from orderlens.llm.wordarrays import TextBlock

CLEAN = "the quick brown fox jumps over the lazy dog and the cat sleeps near a warm old stove"
ODD = [(None, None, None), (1, "", "x"), (2, " \n\t ", None), (3, "one", "x"), (4, "İstanbul don't <|endoftext|> é漢字!", "x"),
       (5, "same line\nsame line\n\nsame line", "y"), (6, "a b c a b c a", "y"), (6, "a b c a b c a", "y"), (7, "word " * 30_000, "y")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string").withColumn("lang", F.lit("en")).withColumn(
        "kept", F.lit("clash")).withColumn("N_Words", F.lit("clash"))


@pytest.fixture(scope="module")
def mixed(spark):
    """Invented texts: 60 clean ones, 20 of punctuation junk; every 4th clean one is insulting."""
    rows = []
    for i in range(80):
        words = [CLEAN.split()[(i * k + k) % 18] for k in range(1, 60)]
        junk, rude = i >= 60, i < 60 and i % 4 == 0
        if rude:
            words[10:10] = ["you", "blockhead" if i % 8 else "blockheed"]
        rows.append((i, " ".join(w + "%%% |" if junk else w for w in words), int(not junk), int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_statistics_match_plain_python(odd):
    got = {r.doc_id: r for r in quality_rules.text_statistics(odd, "text").collect()}
    for doc_id, text, _ in ODD:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_quality_limits_follow_their_group(spark):
    """Made-up figures: a rate that is usual in one source is far outside in the other."""
    def row(i, source, symbols):
        return i, "en", source, 100, 500, symbols, 0, 0, 0, 0
    rows = [row(i, "code", 30 + i % 5) for i in range(300)] + [row(1000 + i, "news", i % 2) for i in range(300)] + [row(5000, "news", 32)]
    stats = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + quality_rules.STATISTICS)
    judged = quality_rules.judge(stats, quality_rules.group_limits(stats, "lang", "source"))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [5000]


def test_small_groups_lean_on_their_language(spark):
    """Made-up figures: symbol rates of 0.1 in one source, of 0.3 in a small one."""
    rows = [(i, "en", "big" if i < 170 else "small", 100, 500, 10 if i < 170 else 30, 0, 0, 0, 0) for i in range(200)]
    stats = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + quality_rules.STATISTICS)
    limits = {r["_source"]: r.symbol_rate_max for r in quality_rules.group_limits(stats, "lang", "source", borrowed=50).collect()}
    # Both quartiles are 0.1 over all, and (30 * 0.3 + 50 * 0.1) / 80 in the small source; the least distance is 0.05.
    assert limits == pytest.approx({"big": 0.15, "small": 0.225})


def test_quality_rules_keep_columns(odd, spark):
    kept = quality_rules.keep_good(odd, "text")
    assert kept.columns == odd.columns and kept.count() == 0  # all are short or repeat themselves
    assert quality_rules.keep_good(odd.limit(0), "text").count() == 0


def test_token_counts_match_the_library(odd):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(odd, "text", path).collect():
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert r.n_bytes == len(text.encode()) and r.over_limit == (r.n_tokens > 2048)


def test_special_strings_keep_their_case(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["<|endoftext|>", "<|ENDOFTEXT|>", "a <|EndOfText|> b", "<|endoftext|><|ENDOFTEXT|>", "x<Y", "X<y"] * 2
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r.n_tokens for r in token_counts.count_tokens(df, "text", path).collect()] == [
        len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_resampling_prefers_the_target(mixed, odd):
    good = mixed.where("quality = 1 and doc_id % 2 = 0")
    assert {r.doc_id for r in importance.resample(mixed, "text", "doc_id", good, k=60).collect()} == set(range(60))
    assert importance.resample(odd, "text", "doc_id", good.select("doc_id").limit(0)).columns == odd.columns
    assert importance.resample(odd.limit(0), "text", "doc_id", good).count() == 0


def test_gumbel_keys_sample_in_proportion(spark):
    weighted = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, math.log(3.0)).otherwise(0.0).alias("log_weight"))
    least = importance.least_sampled(weighted, "id", k=2_000)
    kept = weighted.where(importance.sample_key("id") >= least)
    assert kept.count() == 2_000
    assert abs(kept.where("id % 2 = 0").count() / 2_000 - 0.75) < 0.04


def test_kth_largest(spark):
    values = spark.range(30_000).select((F.col("id") % 9_999).cast("double").alias("x"))
    ordered = sorted((i % 9_999 for i in range(30_000)), reverse=True)
    assert [totals.kth_largest(values, "x", k) for k in (1, 4, 12_345, 30_000, 30_001)] == [
        ordered[0], ordered[3], ordered[12_344], ordered[-1], None]


def test_cross_entropy_separates_junk(mixed, odd):
    rows = cross_entropy.cross_entropy_difference(mixed, "text", "doc_id", mixed.where("quality = 1")).collect()
    assert max(r.loss_difference for r in rows if r.quality) < min(r.loss_difference for r in rows if not r.quality)
    found = cross_entropy.cross_entropy_difference(odd, "text", "doc_id", mixed.limit(0)).collect()
    assert len(found) == len(ODD) and all((r.target_loss is None) == (r.n_scored == 0) for r in found)


@pytest.mark.parametrize("most_frequent", [5, 200, 100_000])
def test_cross_entropy_counts_every_word(spark, most_frequent):
    """Made-up texts of thousands of distinct words against the same model in plain Python, however many counts are shared."""
    rows = [(i, " ".join(f"w{(i * 37 + k * k) % (7 + 600 * (k % 11))}" for k in range(150))) for i in range(200)]
    good = {i for i, _ in rows if i % 3 == 0}

    def counts(texts):
        words = [t.split() for t in texts]
        return Counter(w for t in words for w in ["", *t]), Counter(p for t in words for p in zip(["", *t], [*t, ""]))

    corpus, target = counts(t for _, t in rows), counts(t for i, t in rows if i in good)
    vocabulary = len(corpus[0]) - 1

    def loss(text, singles, pairs):
        words = text.split()
        n = singles.total() - singles[""]
        alone = [-math.log((singles[w] + cross_entropy.ADDED_TO_WORDS) / (n + cross_entropy.ADDED_TO_WORDS * vocabulary)) for w in words]
        after = [-math.log((pairs[a, b] + cross_entropy.ADDED_TO_PAIRS) / (singles[a] + cross_entropy.ADDED_TO_PAIRS * vocabulary))
                 for a, b in zip(["", *words], [*words, ""])]
        return sum(alone + after) / len(alone + after)

    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in cross_entropy.cross_entropy_difference(
        df, "text", "doc_id", df.where(F.col("doc_id").isin(good)), keep=["doc_id"], most_frequent=most_frequent).collect()}
    assert vocabulary > 1_500 and 1 in corpus[0].values() and len(found) == len(rows)
    for i, text in rows:
        own = counts([text] if i in good else [])
        want = [loss(text, *(x - y for x, y in zip(target, own))), loss(text, *corpus)]
        assert (found[i].target_loss, found[i].background_loss) == pytest.approx(want, rel=1e-5)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        now = [i + 1]
        for j, y in enumerate(b):
            now.append(min(row[j] + (x != y), row[j + 1] + 1, now[-1] + 1))
        row = now
    return row[-1]


def test_vocabulary_has_every_word_of_a_large_corpus(spark):
    words = F.transform(F.sequence(F.col("id") * 3000, F.col("id") * 3000 + 2999), lambda i: F.concat(F.lit("w"), i.cast("string")))
    texts = spark.range(300).select(F.array_join(words, " ").alias("text"), F.lit(False).alias("_is_target"))
    counts = cross_entropy.count_frequent(texts, "text", 100)
    assert counts.vocabulary == counts.words[1] == 900_000


def test_term_automaton_accepts_one_edit():
    terms = ["dullard", "dullards", "oaf"]
    words = ["dullard", "dulard", "duullard", "dullart", "bullard", "dullrad", "dullards", "dullardsx", "ullard", "xdullard", "oaf", "oaff", "oa", "d", "other"]
    codes = np.array([ord(c) for w in words for c in w], np.uint32)
    ends = np.cumsum([len(w) for w in words])
    found = toxicity.TermAutomaton(terms).find(codes, ends - [len(w) for w in words], ends)
    want = {}
    for i, w in enumerate(words):
        near = [edit_distance(w, t) for t in terms if w == t or len(t) >= 5]
        if near and min(near) <= 1:
            want[i] = min(near)
    assert dict(zip(found[0].tolist(), found[2].tolist())) == want


def test_disguised_and_quoted_terms():
    """One term in invented lines: hidden behind a digit or sign, quoted, or between two other quotations."""
    lines = {"you blockhead": "plain_hits", "you lockhead": "misspelt_hits", "you plockhead": "misspelt_hits", "you b1ockhead": "disguised_hits",
             "you block-head!": "disguised_hits", "6lockhead": "misspelt_hits", "6blockhead": "plain_hits", "@blockhead": "plain_hits", 'he wrote "you blockhead" again': "quoted_hits",
             "he wrote «blockhead» again": "quoted_hits", 'the "first" fool, you blockhead, and the "second" one': "plain_hits",
             'an inch is 1"\nyou blockhead "now"': "plain_hits", "head of the block - 2 a.b": None}
    found = np.stack(toxicity.features(TextBlock.of(pa.array(list(lines))), toxicity.TermAutomaton(["blockhead"])), 1)
    kinds = toxicity.FEATURES[1:5]
    for row, kind in zip(found[:, 1:5], lines.values()):
        assert [name for name, x in zip(kinds, row) if x] == [kind] * (kind is not None)


def test_toxicity_finds_misspelt_terms(mixed, odd):
    scored = toxicity.toxicity_scores(mixed, "text", "doc_id", mixed.where("doc_id % 3 > 0"), "toxic").collect()
    assert all(r.predicted == r.toxic for r in scored)
    rows = toxicity.toxicity_scores(odd, "text", "doc_id", mixed.limit(0), "toxic").collect()
    assert len(rows) == len(ODD) and {r.predicted for r in rows} == {0}
