"""Rule classification, summaries and the review queue with label carry-over."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators import returns as rt
from orderlens.plans import returns_run
from orderlens.sources import sinks

CATEGORY_RULES = [rt.Rule(1, "Beden", ("beden", "dar")), rt.Rule(2, "Yanlış", ("yanlis", "farkli urun")),
                  rt.Rule(3, "Kargo", ("kargo", "yanlis"))]
PRODUCT_RULES = [rt.Rule(1, "Bot", ("bot",)), rt.Rule(2, "Çanta", ("canta", "bag"))]


def _lines(spark, reasons, products=None):
    products = products or [None] * len(reasons)
    rows = [(str(i), None, r, p) for i, (r, p) in enumerate(zip(reasons, products))]
    return spark.createDataFrame(rows, "siparis_no string, talep_tarihi string, iade_nedeni string, urun_adi string")


def test_reason_rules_whole_words_and_order(spark):
    reasons = ["Beden DAR geldi", "yanlış ürün", "Farklı ürün geldi", "bedeni küçük", None, "kargo geç"]
    got = [(r.primary_category, r.detected_categories, r.nlp_confidence)
           for r in rt.classify_reasons(_lines(spark, reasons), CATEGORY_RULES).orderBy(F.col("siparis_no").cast("int")).collect()]
    assert got == [
        ("Beden", "Beden", "yüksek"),
        ("Yanlış", "Yanlış | Kargo", "orta"),
        ("Yanlış", "Yanlış", "yüksek"),
        ("Diğer / Belirsiz", "Diğer / Belirsiz", "düşük"),
        ("Diğer / Belirsiz", "Diğer / Belirsiz", "düşük"),
        ("Kargo", "Kargo", "yüksek"),
    ]


def test_product_rules_are_substrings_first_match(spark):
    names = ["Siyah Deri Bot 123", "Botanik Desen Çanta", "bagcikli sneaker", None, "  "]
    df = rt.classify_products(_lines(spark, [None] * 5, names), PRODUCT_RULES)
    got = [r.product_type for r in df.orderBy(F.col("siparis_no").cast("int")).collect()]
    assert got == ["Bot", "Bot", "Çanta", "Diğer", "Diğer"]


def test_matrix_rows_sum_to_type_counts(spark, sf001):
    from orderlens.plans import reports
    matrix = reports.product_reason_matrix(spark, sf001)
    counts = {r.product_type: r.return_lines for r in reports.product_summary(spark, sf001).collect()}
    for r in matrix.collect():
        assert sum(v for k, v in r.asDict().items() if k.startswith("cat_")) == counts[r.product_type]


def test_review_queue_carry_over(spark):
    cands = spark.createDataFrame([
        ("kargo gec geldi", "Bot", "Diğer / Belirsiz", "Diğer / Belirsiz", "düşük", 0),
        ("", "Diğer", "Diğer / Belirsiz", "Diğer / Belirsiz", "düşük", 0),
        ("yeni metin", None, "Diğer / Belirsiz", "Diğer / Belirsiz", "düşük", 0),
        ("iki kategori", "Bot", "Beden", "Beden | Kargo", "orta", 2),
        ("tek kategori", "Bot", "Beden", "Beden", "yüksek", 1),
    ], "normalized_reason string, product_type string, primary_category string, detected_categories string, "
       "nlp_confidence string, category_count int")
    previous = spark.createDataFrame([
        (5, "kargo gec geldi", "Bot", " ", "Nötr talep"),
        (9, "kargo gec geldi", "Bot", "Teslimat / Paket", "Memnuniyetsizlik"),
        (7, "kargo gec geldi", "Bot", "Kusur / Hasar", None),
        (3, "yeni metin", None, None, "Belirsiz"),
        (4, "iki kategori", "Bot", "", None),
    ], "review_id long, normalized_reason string, product_type string, manual_category string, manual_sentiment string")
    queue = rt.build_review_queue(cands, previous).collect()
    assert sorted(r.review_id for r in queue) == [1, 2, 3, 4]
    got = {r.normalized_reason: (r.manual_category, r.manual_sentiment) for r in queue}
    assert got["kargo gec geldi"] == ("Kusur / Hasar", None)
    assert got[""] == ("Diğer / Belirsiz", None)
    assert got["yeni metin"] == (None, "Belirsiz")
    assert got["iki kategori"] == ("", None)
    assert "tek kategori" not in got


def test_return_text_run_writes_everything_without_raw_text(spark, sf0001, out_dir):
    summary = returns_run.return_text_report(spark, sf0001, out_dir)
    total = sum(r.return_lines for r in summary.collect())
    lines = spark.read.parquet(f"{sf0001}/return_requests.parquet").count()
    assert total == lines
    assert abs(sum(r.share_of_return_lines for r in summary.collect()) - 100) < 1e-9
    for table in (returns_run.REASON_SUMMARY, returns_run.PRODUCT_SUMMARY, returns_run.PRODUCT_REASON,
                  returns_run.MONTHLY_REASON, returns_run.REVIEW_QUEUE, returns_run.TONE_SUMMARY):
        assert sinks.read_latest(spark, out_dir, table) is not None
    assert sinks.read_latest(spark, out_dir, returns_run.TONE_SUMMARY).count() == 0
    stored = sinks.read_latest(spark, out_dir, returns_run.LINES_TABLE)
    assert "iade_nedeni" not in stored.columns
    leaked = stored.where(F.col("normalized_reason").rlike(r"@|\d{10,}")).count()
    assert leaked == 0
