"""Labels, folds, TF-IDF and the classifiers trained on the labelled review queue."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.operators import learn
from orderlens.plans import reports, returns_run, training
from orderlens.sources import tables as tb


def test_canonical_labels(spark):
    queue = spark.createDataFrame([
        (1, "a b", " Beden / Kalıp | Kusur / Hasar ", "NÖTR TALEP"),
        (2, "c d", "Kusur / Görünüm", "hayal kirikligi"),
        (3, "", "Beden / Kalıp", "?"),
        (4, "e", "  ", "Belirsiz"),
        (5, "f", None, None),
    ], "review_id long, normalized_reason string, manual_category string, manual_sentiment string")
    labels = {r.review_id: r.label for r in learn.canonical_reason_labels(queue).collect()}
    assert labels == {1: "Beden / Kalıp", 2: "Görünüm / Beğeni", 3: "Beden / Kalıp"}
    assert {r.review_id for r in learn.reason_training_rows(queue).collect()} == {1, 2}
    tones = {r.review_id: (r.sentiment, r.is_training) for r in learn.canonical_tone_labels(queue).collect()}
    assert tones == {1: ("Nötr talep", True), 2: ("Hayal kırıklığı", True), 4: ("Belirsiz", False)}


def test_folds_are_stratified_and_repeatable(spark, sf001):
    a = reports.stratified_folds(spark, sf001).collect()
    b = reports.stratified_folds(spark, sf001).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per = Counter((r.label, r.fold) for r in a)
    for label in {r.label for r in a}:
        sizes = [per[(label, f)] for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_class_weights_sum_to_rows(spark, sf001):
    rows = reports.class_balance(spark, sf001).collect()
    n = sum(r.row_count for r in rows)
    assert sum(r.row_count * r.class_weight for r in rows) == pytest.approx(n)


def test_fold_count_errors():
    with pytest.raises(learn.TrainingDataError):
        learn.fold_count([{"row_count": 5}])
    with pytest.raises(learn.TrainingDataError):
        learn.fold_count([{"row_count": 5}, {"row_count": 1}])
    assert learn.fold_count([{"row_count": 5}, {"row_count": 2}]) == 2


def test_word_tfidf_brute_force(spark):
    texts = [(1, "kargo gec geldi kargo"), (2, "kargo hasarli"), (3, "  "), (4, "a bc")]
    queue = spark.createDataFrame(texts, "review_id long, normalized_reason string")
    got = {(r.review_id, r.term): r.weight for r in learn.word_tfidf(queue).collect()}
    docs = {1: ["kargo", "gec", "geldi", "kargo", "kargo gec", "gec geldi", "geldi kargo"],
            2: ["kargo", "hasarli", "kargo hasarli"], 4: ["bc"]}
    n = len(docs)
    df = Counter(t for terms in docs.values() for t in set(terms))
    want = {}
    for d, terms in docs.items():
        w = {t: (1 + math.log(c)) * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in Counter(terms).items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        want.update({(d, t): v / norm for t, v in w.items()})
    assert got == pytest.approx(want)


def test_tfidf_counts_terms_without_moving_them(spark):
    queue = spark.createDataFrame([(1, "kargo gec geldi"), (2, "kargo hasarli")], "review_id long, normalized_reason string")
    plan = learn.char_tfidf(queue)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_doc#" in plan
    assert not re.search(r"Exchange hashpartitioning\(_doc#[^)]*term#", plan)
    assert "Aggregate(keys=[_doc#" not in plan  # it would hold the terms of many documents at once


def test_terms_are_counted_within_each_array(spark):
    arrays = [["b", "a", "b"], ["a"], [], ["ş", "s", "ş", "S", "ş"], ["", "x", ""], ["x"] * 20_000 + ["y"], None]
    df = spark.createDataFrame(list(enumerate(arrays)), "id int, terms array<string>")
    found = df.select("id", F.inline(learn.counted_terms(F.col("terms")))).collect()
    assert sorted(map(tuple, found)) == sorted((i, t, n) for i, terms in enumerate(arrays) for t, n in Counter(terms).items())


def test_repeated_rows_are_documents_of_their_own(spark):
    rows = [(1, "kargo kargo"), (1, "kargo kargo"), (None, "gec"), (2, None), (3, " ")]
    got = learn.word_tfidf(spark.createDataFrame(rows, "review_id long, normalized_reason string")).collect()
    assert Counter((r.review_id, r.term) for r in got) == {(1, "kargo"): 2, (1, "kargo kargo"): 2, (None, "gec"): 1}
    assert all(r.weight == 1 for r in got if r.review_id is None)


def test_char_grams_span_words(spark):
    df = spark.createDataFrame([("ab  cd",), ("ab",)], "t string")
    got = [r[0] for r in df.select(learn.char_terms(F.col("t"))).collect()]
    assert got[0] == ["ab ", "b c", " cd", "ab c", "b cd", "ab cd"]
    assert got[1] == []


def test_char_grams_of_a_long_text_take_linear_time(spark):
    text = "çok küçük 👟 geldi " * 10_000
    df = spark.createDataFrame([(text,)], "t string")
    began = time.monotonic()
    got = df.select(learn.char_terms(F.col("t"))).first()[0]
    assert time.monotonic() - began < 60
    assert got == [text[i:i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)]


def test_character_vectors_count_the_hashed_terms(spark):
    texts = ["", "ab", "abc", "kargo  gec\tgeldi kargo", "çok küçük 😀😀😀😀😀 ñandú €€€€", "uzun " * 3000, None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    rows = learn.with_hashed_terms(df, "t").withColumn("buckets", learn.hash_buckets(learn.char_terms(F.coalesce("t", F.lit("")))))
    for r in rows.collect():
        want = {b: 1 + math.log(n) for b, n in Counter(r.buckets).items()}
        assert dict(zip(r._char_tf.indices.tolist(), r._char_tf.values.tolist())) == pytest.approx(want)


def test_tone_summary_scores_each_line_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def tone(text):
        calls.add(1)
        return text or None

    lines = spark.createDataFrame([("1", "a"), ("1", "a"), (None, "a"), ("2", "b"), ("3", "")], "siparis_no string, t string")
    got = returns_run.tone_summary(lines.withColumn("model_sentiment", tone("t"))).collect()
    assert sorted(map(tuple, got)) == [("a", 3, 1, 75.0), ("b", 1, 1, 25.0)]
    assert calls.value == 5


def test_hashed_terms_weigh_repeats(spark):
    df = spark.createDataFrame([(1, "kargo kargo gec"), (2, "kargo gec"), (3, ""), (4, None)], "id long, t string")
    got = {r.id: r._word_tf for r in learn.with_hashed_terms(df, "t").collect()}
    assert sorted(got[1].values) == pytest.approx([1, 1, 1, 1 + math.log(2)])
    assert sorted(got[2].values) == [1, 1, 1]
    assert set(got[2].indices) < set(got[1].indices)
    assert got[3].numNonzeros() == got[4].numNonzeros() == 0


def test_classifier_learns_and_scores_odd_texts(spark):
    rows = spark.createDataFrame([("beden kucuk", "size"), ("beden buyuk geldi", "size"), ("kargo gec", "delivery"),
                                  ("kargo gelmedi", "delivery")], "normalized_reason string, label string")
    model = learn.fit_text_classifier(rows)
    lines = spark.createDataFrame([("beden olmadi",), ("kargo kargo",), (" ",), (None,)], "normalized_reason string")
    got = {r.normalized_reason: r.found for r in learn.apply_model(model, lines, "found").collect()}
    assert got == {"beden olmadi": "size", "kargo kargo": "delivery", " ": None, None: None}


def test_scoring_agrees_with_the_pipeline_and_passes_no_vectors(spark, capsys):
    texts = ["beden kucuk", "beden buyuk geldi", "kargo gec", "kargo gelmedi gelmedi", "renk soluk"]
    rows = spark.createDataFrame(zip(texts, ["size", "size", "delivery", "delivery", "colour"]), "normalized_reason string, label string")
    model = learn.fit_text_classifier(rows)
    lines = spark.createDataFrame([(t,) for t in [*texts, "renk renk kargo", "kargo beden", "x", "", None, "şişe 😀 renk"]],
                                  "normalized_reason string").coalesce(1)
    found = learn.predict(model, lines, "found")
    expected = model.transform(learn.with_hashed_terms(lines)).select("normalized_reason", "prediction")
    assert [tuple(r) for r in found.collect()] == [tuple(r) for r in expected.collect()]
    capsys.readouterr()
    found.explain()
    assert "UDF(" not in capsys.readouterr().out  # each step of the pipeline would be one, with a vector per line


def test_metrics_by_hand(spark):
    pairs = spark.createDataFrame([*zip("aaabbc", "aabbac")], "label string, predicted string")
    got = learn.classification_metrics(pairs).first()
    # a 2/3, b 1/2, c 1
    assert (got.row_count, got.class_count) == (6, 3)
    assert (got.accuracy, got.macro_f1, got.weighted_f1) == pytest.approx((4 / 6, 13 / 18, 4 / 6))


def test_reason_classifier_beats_majority_and_scores_lines(spark, sf001, out_dir):
    metrics = {r.model: r for r in training.train_reason_classifier(spark, sf001, out_dir).collect()}
    rows = learn.reason_training_rows(tb.read_review_queue(spark, sf001))
    counts = [r["count"] for r in rows.groupBy("label").count().collect()]
    largest_share = max(counts) / sum(counts)
    model = metrics["tfidf_logistic"]
    assert model.row_count == sum(counts) and model.class_count == len(counts)
    assert model.accuracy >= largest_share
    assert metrics["rule_baseline"].evaluation == "same_rows"
    scored = training.apply_reason_model(spark, sf001, out_dir)
    labels = {r.label for r in rows.select("label").distinct().collect()}
    got = scored.collect()
    assert len(got) == spark.read.parquet(f"{sf001}/return_requests.parquet").count()
    assert {r.model_category for r in got if r.model_category is not None} <= labels
    assert all((r.model_category is None) == (r.normalized_reason.strip() == "") for r in got)
    assert all(r.effective_category == (r.model_category or r.primary_category) for r in got)
    same_text = {}
    for r in got:
        same_text.setdefault(r.normalized_reason, set()).add(r.model_category)
    assert all(len(v) == 1 for v in same_text.values())


def test_concurrent_fold_fits_match_sequential(spark, sf0001):
    rows = learn.reason_training_rows(tb.read_review_queue(spark, sf0001))
    k = learn.fold_count(learn.class_balance(rows).collect())
    folded = learn.stratified_folds(rows, k).cache()
    one = sorted((r.review_id, r.predicted) for r in learn.out_of_fold_predictions(folded, k, parallelism=1).collect())
    many = sorted((r.review_id, r.predicted) for r in learn.out_of_fold_predictions(folded, k).collect())
    assert one == many and len(one) == folded.count()


def test_tone_model_scores_lines(spark, sf0001, out_dir):
    tones = set(learn.TONE_ALIASES.values()) - {learn.UNDECIDED_TONE}
    scored = training.apply_tone_model(spark, sf0001, out_dir).collect()
    assert len(scored) == spark.read.parquet(f"{sf0001}/return_requests.parquet").count()
    assert {r.model_sentiment for r in scored} - {None} <= tones
    assert all((r.model_sentiment is None) == (not r.normalized_reason.strip()) for r in scored)
