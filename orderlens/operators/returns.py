"""Return-reason text operators: fold and scrub reasons, rule classification, summaries, review queue.

Rule tables are configuration (a handful of rows, same at every data size). They are read on the
driver once, size-checked, and compiled into column expressions: one whole-word alternation regex
per category and one substring chain for product types, so classification runs in codegen
without any join or per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import clean_cell, fold_text, word_pattern
from orderlens.operators.indexing import with_dense_index
from orderlens.operators.orders import KEY, parse_request_time

FALLBACK_CATEGORY = "Diğer / Belirsiz"
FALLBACK_PRODUCT = "Diğer"
CONFIDENCE = {"none": "düşük", "several": "orta", "one": "yüksek"}
NO_MONTH = "NaT"
MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keywords: tuple[str, ...]


def load_rules(rules: DataFrame, label_col: str) -> list[Rule]:
    """Read a rule table (priority, label, keywords) into priority order, with a size check."""
    rows = rules.select("priority", label_col, "keywords").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule table has more than {MAX_RULES} rows; it is meant to be configuration")
    out = [Rule(int(r["priority"]), r[label_col], tuple(k for k in (r["keywords"] or []) if k))
           for r in rows]
    return sorted(out, key=lambda r: r.priority)


# ---------------------------------------------------------------- classification

def matched_categories(folded: Column, rules: list[Rule]) -> Column:
    """Array of matching category labels in priority order (whole-word keyword match)."""
    hits = [F.when(folded.rlike(word_pattern(list(r.keywords))), F.lit(r.label))
            for r in rules if r.keywords]
    if not hits:
        return F.array().cast("array<string>")
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def classify_reasons(lines: DataFrame, rules: list[Rule], text_col: str = "iade_nedeni",
                     fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Adds normalized_reason, primary_category, detected_categories, nlp_confidence."""
    df = lines.withColumn("normalized_reason", fold_text(F.col(text_col)))
    df = df.withColumn("_matched", matched_categories(F.col("normalized_reason"), rules))
    n = F.size("_matched")
    return df.withColumns({
        "primary_category": F.when(n > 0, F.col("_matched")[0]).otherwise(F.lit(fallback)),
        "detected_categories": F.when(n > 0, F.array_join("_matched", " | ")).otherwise(F.lit(fallback)),
        "nlp_confidence": F.when(n == 0, F.lit(CONFIDENCE["none"]))
        .when(n > 1, F.lit(CONFIDENCE["several"])).otherwise(F.lit(CONFIDENCE["one"])),
        "category_count": n,
    }).drop("_matched")


def product_type(folded_name: Column, rules: list[Rule], fallback: str = FALLBACK_PRODUCT) -> Column:
    """First rule (by priority) with a keyword that is a substring of the folded name."""
    out = None
    for r in rules:
        if not r.keywords:
            continue
        cond = None
        for k in r.keywords:
            c = F.instr(folded_name, k) > 0
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(r.label)) if out is None else out.when(cond, F.lit(r.label))
    return F.lit(fallback) if out is None else out.otherwise(F.lit(fallback))


def classify_products(lines: DataFrame, rules: list[Rule], name_col: str = "urun_adi") -> DataFrame:
    # The folded name is its own column so that every keyword test reads it instead of folding
    # the name again (the optimizer keeps a projection apart when merging would repeat it).
    return (lines.withColumn("_folded_name", fold_text(F.col(name_col)))
            .withColumn("product_type", product_type(F.col("_folded_name"), rules))
            .drop("_folded_name"))


def classify_lines(lines: DataFrame, category_rules: list[Rule], product_rules: list[Rule]) -> DataFrame:
    """Every return line with cleaned key, parsed request time, folded reason, categories and
    product type. The raw reason text is kept as ``iade_nedeni`` for callers that need it."""
    df = lines.withColumns({
        KEY: clean_cell(F.col(KEY)),
        "talep_tarihi": parse_request_time(clean_cell(F.col("talep_tarihi"))),
    })
    df = classify_reasons(df, category_rules)
    return classify_products(df, product_rules)


# ---------------------------------------------------------------- summaries

def share_summary(lines: DataFrame, by: str, out_name: str | None = None, skip_null: bool = False) -> DataFrame:
    """Lines, distinct non-null orders and share of all lines (percent) per value of ``by``.

    With ``skip_null``, lines without a value are neither listed nor part of all lines.
    """
    agg = lines.groupBy(F.col(by).alias(out_name or by)).agg(
        F.count(by if skip_null else F.lit(1)).alias("return_lines"),
        F.count_distinct(KEY).alias("unique_orders"),
    )
    if skip_null:
        agg = agg.where("return_lines > 0")
    # The summary has one row per category/product type: a global window over it is tiny.
    total = F.sum("return_lines").over(Window.partitionBy())
    return agg.withColumn("share_of_return_lines", F.col("return_lines") * 100.0 / total)


def monthly_reasons(classified: DataFrame, category_col: str = "primary_category") -> DataFrame:
    month = F.coalesce(F.date_format("talep_tarihi", "yyyy-MM"), F.lit(NO_MONTH))
    return classified.groupBy(month.alias("month"), F.col(category_col).alias("primary_category")).agg(
        F.count(F.lit(1)).alias("return_lines"))


def product_reason_counts(classified: DataFrame, category_col: str = "primary_category") -> DataFrame:
    return classified.groupBy("product_type", F.col(category_col).alias("primary_category")).agg(
        F.count(F.lit(1)).alias("return_lines"))


def product_reason_matrix(counts: DataFrame, category_rules: list[Rule],
                          fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Wide product type x category counts: cat_<priority> per rule and cat_other, zero-filled."""
    columns = [(f"cat_{r.priority}", r.label) for r in category_rules] + [("cat_other", fallback)]
    cells = [
        F.coalesce(F.sum(F.when(F.col("primary_category") == label, F.col("return_lines"))),
                   F.lit(0)).cast("bigint").alias(name)
        for name, label in columns
    ]
    return counts.groupBy("product_type").agg(*cells)


# ---------------------------------------------------------------- review queue

QUEUE_COLUMNS = ("review_id", "normalized_reason", "product_type", "primary_category",
                 "detected_categories", "nlp_confidence", "manual_category", "manual_sentiment")


def is_blank(col: Column) -> Column:
    return F.coalesce(F.trim(col) == "", F.lit(True))


def review_candidates(classified: DataFrame, fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Lines the rules could not settle: fallback category or several categories."""
    return classified.where((F.col("primary_category") == fallback) | (F.col("category_count") > 1))


def best_previous_labels(previous: DataFrame) -> DataFrame:
    """Per (normalized_reason, product_type) of the previous queue: labels of the row with a
    non-blank manual_category and the smallest review_id, else of the smallest review_id."""
    rank = F.struct(is_blank(F.col("manual_category")).cast("int").alias("b"),
                    F.col("review_id").alias("r"))
    return previous.groupBy("normalized_reason", "product_type").agg(
        F.min_by(F.struct("manual_category", "manual_sentiment"), rank).alias("_labels"))


def carry_labels(queue: DataFrame, previous: DataFrame | None, fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Attach manual labels from the previous queue by (text, product) pair, null-safe."""
    if previous is None:
        out = queue.withColumns({"manual_category": F.lit(None).cast("string"),
                                 "manual_sentiment": F.lit(None).cast("string")})
    else:
        best = best_previous_labels(previous).withColumnsRenamed(
            {"normalized_reason": "_pr", "product_type": "_pp"})
        cond = (F.col("normalized_reason").eqNullSafe(F.col("_pr"))
                & F.col("product_type").eqNullSafe(F.col("_pp")))
        out = queue.join(best, cond, "left").select(
            *queue.columns, F.col("_labels.manual_category").alias("manual_category"),
            F.col("_labels.manual_sentiment").alias("manual_sentiment"))
    return out.withColumn(
        "manual_category",
        F.when(is_blank(F.col("normalized_reason")) & F.col("manual_category").isNull(), F.lit(fallback))
        .otherwise(F.col("manual_category")))


def build_review_queue(classified: DataFrame, previous: DataFrame | None,
                       extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Review queue with ids 1..N (distributed numbering) and carried-over labels."""
    cols = ["normalized_reason", "product_type", "primary_category", "detected_categories",
            "nlp_confidence", *extra_columns]
    cands = review_candidates(classified).select(*cols)
    numbered = with_dense_index(cands, "review_id")
    labelled = carry_labels(numbered, previous)
    return labelled.select(*QUEUE_COLUMNS, *extra_columns)
