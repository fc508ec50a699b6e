"""Learning from the hand-labelled review queue: labels, TF-IDF, folds, classifiers, metrics.

Feature tables (``word_tfidf`` / ``char_tfidf``) are long-form DataFrames computed with explode and
aggregations, so they scale with the text volume. The classifiers use the same terms (words and word
pairs, and runs of 3 to 5 characters), hashed into two blocks of fixed width: no vocabulary is collected
and no term is dropped. Weights are 1 + ln(count), smoothed IDF (ln((1+N)/(1+df)) + 1) and L2
normalisation per block. A class-weighted multinomial logistic regression learns from them. Its
regularisation (1/N with weights summing to N) equals an unscaled L2 penalty of one half, as in the
usual C=1 formulation.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF, ElementwiseProduct, IndexToString, Normalizer, StringIndexerModel, VarianceThresholdSelector, VectorAssembler,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from orderlens.functions.text import fold_text
from orderlens.operators.indexing import with_dense_index
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import POS

# Old category names in hand labels, read as their current name.
REASON_LABEL_FIXES = {"Kusur / Görünüm": "Görünüm / Beğeni"}

# Folded spellings of the allowed tones and their display form.
TONE_ALIASES = {
    "notr talep": "Nötr talep",
    "memnuniyetsizlik": "Memnuniyetsizlik",
    "hayal kirikligi": "Hayal kırıklığı",
    "sert sikayet": "Sert şikâyet",
    "belirsiz": "Belirsiz",
}
UNDECIDED_TONE = "Belirsiz"

MAX_FOLDS = 3
# Width of each block of hashed terms. Saved models depend on it.
HASHED_TERMS = 1 << 15
TERM_VECTORS = ("_word_tf", "_char_tf")
# Shortest and longest run of characters that is a term.
CHAR_RUNS = (3, 5)

log = logging.getLogger(__name__)


class TrainingDataError(ValueError):
    """Raised when the labelled rows cannot support a classifier (too few classes or rows)."""


def _blank(col: Column) -> Column:
    return F.coalesce(F.trim(col) == "", F.lit(True))


# ---------------------------------------------------------------- labels

def canonical_reason_labels(queue: DataFrame, fixes: dict = REASON_LABEL_FIXES) -> DataFrame:
    """label = first ' | ' part of the trimmed manual_category, old names mapped; blanks dropped."""
    first = F.trim(F.split(F.trim(F.col("manual_category")), r" \| ")[0])
    label = first
    for old, new in fixes.items():
        label = F.when(first == old, F.lit(new)).otherwise(label)
    keep = [c for c in ("review_id", "normalized_reason", "primary_category", "refreshed_at", POS) if c in queue.columns]
    return (queue.where(~_blank(F.col("manual_category")))
            .select(*keep, label.alias("label"))
            .where(~_blank(F.col("label"))))


def canonical_tone_labels(queue: DataFrame, aliases: dict = TONE_ALIASES) -> DataFrame:
    """sentiment = allowed tone whose folded spelling equals the folded manual_sentiment."""
    folded = F.col("_folded_tone")
    tone = None
    for spelling, display in aliases.items():
        tone = F.when(folded == spelling, F.lit(display)) if tone is None else tone.when(
            folded == spelling, F.lit(display))
    keep = [c for c in ("review_id", "normalized_reason", POS) if c in queue.columns]
    # Folded once per row into its own column; every alias comparison reads it.
    return (queue.where(F.col("manual_sentiment").isNotNull())
            .withColumn("_folded_tone", fold_text(F.col("manual_sentiment")))
            .select(*keep, tone.alias("sentiment"))
            .where(F.col("sentiment").isNotNull())
            .withColumn("is_training", F.col("sentiment") != UNDECIDED_TONE))


def reason_training_rows(queue: DataFrame) -> DataFrame:
    return canonical_reason_labels(queue).where(~_blank(F.col("normalized_reason")))


def first_labelled_rows(history: DataFrame) -> DataFrame:
    """Training rows of dated queue copies: of each review_id those of the earliest refresh that has any.

    Repeated rows of that refresh all count.
    """
    rows = reason_training_rows(history)
    first = rows.groupBy("review_id").agg(F.min("refreshed_at").alias("refreshed_at"))
    return rows.join(first, ["review_id", "refreshed_at"], "left_semi")


def tone_training_rows(queue: DataFrame) -> DataFrame:
    return (canonical_tone_labels(queue).where(F.col("is_training") & ~_blank(F.col("normalized_reason")))
            .withColumnRenamed("sentiment", "label").drop("is_training"))


def require_columns(df: DataFrame, columns: tuple[str, ...]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise TrainingDataError(f"labelled table lacks required columns: {missing}")


# ---------------------------------------------------------------- class balance and folds

def class_balance(rows: DataFrame) -> DataFrame:
    """row_count per label and the balancing weight N / (k * row_count)."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per label: the global window is over the class list only.
    w = Window.partitionBy()
    return counts.withColumn(
        "class_weight",
        F.sum("row_count").over(w) / (F.count(F.lit(1)).over(w) * F.col("row_count")))


def fold_count(balance_rows: list, max_folds: int = MAX_FOLDS) -> int:
    """k = min(max_folds, smallest class); fails with fewer than two classes or k < 2."""
    if len(balance_rows) < 2:
        raise TrainingDataError(f"need at least two label classes, found {len(balance_rows)}")
    k = min(max_folds, min(r["row_count"] for r in balance_rows))
    if k < 2:
        raise TrainingDataError("the smallest label class has fewer than two rows")
    return int(k)


def stratified_folds(rows: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """fold in 0..k-1 so that within each label fold sizes differ by at most one.

    Rows are globally ordered by (label, seeded hash, id, position) - a range-partitioned sort,
    so a dominant label is spread over many tasks - numbered densely, and a row's rank within
    its label is its number minus the label's first number (a one-row-per-label table).
    """
    tie = [F.col(c) for c in ("review_id", POS) if c in rows.columns]
    h = F.xxhash64(*tie, F.lit(seed))
    numbered = with_dense_index(rows.withColumn("_h", h), "_idx", order_by=[F.col("label"), F.col("_h"), *tie])
    first = numbered.groupBy("label").agg(F.min("_idx").alias("_first"))
    return (numbered.join(F.broadcast(first), "label")
            .withColumn("fold", ((F.col("_idx") - F.col("_first")) % k).cast("int"))
            .drop("_h", "_idx", "_first"))


# ---------------------------------------------------------------- long-form TF-IDF

def counted_terms(terms: Column) -> Column:
    """(term, _tf) of each distinct term of an array, and how often it occurs there.

    Equal terms stand together in the sorted array, so a term's count is the distance to where the next one starts.
    """
    def between(starts: Column, ordered: Column) -> Column:
        return F.transform(starts, lambda start, i: F.struct(
            F.get(ordered, start).alias("term"), (F.coalesce(F.get(starts, i + 1), F.size(ordered)) - start).alias("_tf")))

    def counts(ordered: Column) -> Column:
        starts = F.array_compact(F.transform(ordered, lambda term, i: F.when(~term.eqNullSafe(F.get(ordered, i - 1)), i)))
        return F.transform(F.array(starts), lambda x: between(x, ordered))[0]

    # As in word_terms, transform over a one-element array names what is read more than once.
    return F.transform(F.array(F.sort_array(terms)), counts)[0]


def _tfidf_long(docs: DataFrame, terms: Column, id_col: str) -> DataFrame:
    """(id, term, weight): (1 + ln tf) * (ln((1+N)/(1+df)) + 1), L2-normalised per document."""
    # A document is one row, so its terms are counted there. Grouping by document would hold the terms of all
    # documents of a task at once, which are many times longer than the texts that partitions are sized by.
    tf = docs.select(id_col, "_doc", F.inline(counted_terms(terms)))
    df_counts = docs.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    weighted = tf.join(df_counts, "term").withColumn(
        "_w", (F.lit(1.0) + F.log(F.col("_tf"))) * (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("_df"))) + 1.0))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("_doc")))
    return weighted.select(id_col, "term", (F.col("_w") / norm).alias("weight"))


def _documents(queue: DataFrame, text_col: str) -> DataFrame:
    doc_id = F.col(POS) if POS in queue.columns else F.monotonically_increasing_id()
    return queue.where(~_blank(F.col(text_col))).select(
        "review_id", F.col(text_col).alias("_text"), doc_id.alias("_doc"))


def word_terms(text: Column) -> Column:
    """Tokens (runs of 2+ word characters) followed by adjacent token pairs."""
    def with_pairs(tokens: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))),
                            lambda i: F.concat_ws(" ", F.element_at(tokens, i), F.element_at(tokens, i + 1)))
        return F.flatten(F.array(tokens, F.when(F.size(tokens) > 1, pairs).otherwise(F.array().cast("array<string>"))))

    # transform over a one-element array names the tokens, so that they are found once and not for every pair.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(r"(?U)\w\w+"), 0)), with_pairs)[0]


def squeezed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\s+", " ")


def char_terms(text: Column, lo: int = CHAR_RUNS[0], hi: int = CHAR_RUNS[1]) -> Column:
    """Every substring of lo..hi characters of the whitespace-squeezed text (spaces included)."""
    def grams_of(letters: Column, n: int) -> Column:
        starts = F.slice(letters, 1, F.greatest(F.size(letters) - n + 1, F.lit(0)))
        return F.transform(starts, lambda _, i: F.concat(*[F.get(letters, i + k) for k in range(n)]))

    # Substrings of a long text would each be searched from its start, so it is split into characters. transform over
    # a one-element array names them, so that this is done once.
    letters = F.array(F.split(squeezed(text), ""))
    return F.transform(letters, lambda x: F.flatten(F.array(*[grams_of(x, n) for n in range(lo, hi + 1)])))[0]


def word_tfidf(queue: DataFrame, text_col: str = "normalized_reason") -> DataFrame:
    docs = _documents(queue, text_col)
    return _tfidf_long(docs, word_terms(F.col("_text")), "review_id")


def char_tfidf(queue: DataFrame, text_col: str = "normalized_reason") -> DataFrame:
    docs = _documents(queue, text_col)
    return _tfidf_long(docs, char_terms(F.col("_text")), "review_id")


# ---------------------------------------------------------------- classifier

@dataclass(frozen=True)
class ClassifierConfig:
    max_iter: int = 3000
    tol: float = 1e-5
    c: float = 1.0


def hash_buckets(terms: Column, width: int = HASHED_TERMS) -> Column:
    return F.transform(terms, lambda t: F.pmod(F.xxhash64(t), F.lit(width)).cast("int"))


def _word_places(buckets: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Text number * HASHED_TERMS + bucket of each term; ``sizes`` are the lengths of the lists."""
    sizes = sizes.to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(sizes)), sizes) * HASHED_TERMS + buckets.flatten().to_numpy(zero_copy_only=False)


def _count_weights(places: np.ndarray, texts: int) -> pa.Array:
    """Sparse vectors with 1 + ln(count) per text and bucket; a place is text number * HASHED_TERMS + bucket."""
    places, counts = np.unique(places, return_counts=True)
    ends = np.searchsorted(places, np.arange(texts + 1) * HASHED_TERMS).astype(np.int32)
    indices, values = (pa.ListArray.from_arrays(ends, x) for x in ((places % HASHED_TERMS).astype(np.int32), 1 + np.log(counts)))
    return pa.StructArray.from_arrays(
        [np.zeros(texts, np.int8), np.full(texts, HASHED_TERMS, np.int32), indices, values], names=["type", "size", "indices", "values"])


@F.arrow_udf(VectorUDT())
def _bucket_weights(buckets: pa.Array, sizes: pa.Array) -> pa.Array:
    """Vectors of each text's hash buckets; ``sizes`` are the lengths of the lists."""
    return _count_weights(_word_places(buckets, sizes), len(sizes))


def _piece_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Spark's xxhash64 of the pieces of ``length`` < 32 bytes at ``starts``; ``words`` has the four bytes from each place on."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    def word(at: int) -> np.ndarray:
        return words[starts + at].astype(np.uint64)

    h = np.full(len(starts), p5 + np.uint64(42 + length))
    for at in range(0, length - 7, 8):
        h = turned(h ^ turned((word(at) | word(at + 4) << np.uint64(32)) * p2, 31) * p1, 27) * p1 + p4
    at = length // 8 * 8
    if length - at >= 4:
        h, at = turned(h ^ word(at) * p1, 23) * p2 + p3, at + 4
    for at in range(at, length):  # what is left, byte by byte
        h = turned(h ^ (word(at) & np.uint64(255)) * p5, 11) * p1
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    return (h ^ h >> np.uint64(32)).view(np.int64)


def _char_places(texts: pa.Array) -> np.ndarray:
    """Places of the buckets that ``hash_buckets(char_terms(text))`` has, without making a string of each term."""
    texts = texts.cast(pa.large_string())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.zeros(borders[-1] - borders[0] + 8, np.uint8)  # some bytes more, so that four can be read anywhere
    if len(data) > 8:
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[borders[0]:borders[-1]]
    words = np.lib.stride_tricks.sliding_window_view(data, 4).copy().view("<u4").ravel()
    is_letter = data[:-8] & 0xC0 != 0x80  # the first byte of a character in UTF-8
    letters = np.append(np.flatnonzero(is_letter), len(data) - 8)
    ends = np.append(0, np.cumsum(is_letter))[borders - borders[0]]
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    places = []
    for n in range(CHAR_RUNS[0], CHAR_RUNS[1] + 1):
        first = np.flatnonzero(np.arange(n, len(text) + n) <= ends[1:][text])
        starts, lengths = letters[first], letters[first + n] - letters[first]
        for length in np.unique(lengths):
            same = lengths == length
            places.append(text[first[same]] * HASHED_TERMS + _piece_hashes(words, starts[same], int(length)) % HASHED_TERMS)
    return np.concatenate([np.zeros(0, np.int64), *places])


@F.arrow_udf(VectorUDT())
def _char_weights(texts: pa.Array) -> pa.Array:
    """Vectors of the buckets of each text's runs of characters."""
    return _count_weights(_char_places(texts), len(texts))


def _term_columns(df: DataFrame, text_col: str) -> DataFrame:
    """df with what the terms are hashed from: ``_words`` (buckets) and ``_squeezed`` (text); null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select("*", hash_buckets(word_terms(text)).alias("_words"), squeezed(text).alias("_squeezed"))


def with_hashed_terms(df: DataFrame, text_col: str = "normalized_reason") -> DataFrame:
    """df with the vectors ``_word_tf`` and ``_char_tf`` that the classifiers read; null text counts as empty.

    Vectors that df has already are kept, so that several classifiers can share them.
    """
    if set(TERM_VECTORS) <= set(df.columns):
        return df
    # Both arguments read the same column, so Spark keeps it apart: it can't pass lambda functions to Python.
    return _term_columns(df, text_col).select(*df.columns, _bucket_weights("_words", F.size("_words")).alias("_word_tf"), _char_weights("_squeezed").alias("_char_tf"))


def _smoothed_idf(tf: DataFrame) -> list[ElementwiseProduct]:
    """Steps that weigh both term vectors; one pass over ``tf`` gives the weights of both."""
    joined = VectorAssembler(inputCols=[*TERM_VECTORS], outputCol="_tf").transform(tf)
    idf = IDF(inputCol="_tf", outputCol="_raw_idf").fit(joined).idf.toArray() + 1.0
    return [ElementwiseProduct(inputCol=col, outputCol=f"{col}idf", scalingVec=Vectors.dense(part))
            for col, part in zip(TERM_VECTORS, np.split(idf, 2))]


def fit_text_classifier(rows: DataFrame, text_col: str = "normalized_reason", label_col: str = "label",
                        cfg: ClassifierConfig = ClassifierConfig()) -> PipelineModel:
    """Fit IDF weights and a class-balanced logistic regression on ``rows`` (text, label).

    The model reads the columns of :func:`with_hashed_terms`. If ``rows`` has them already, they are used.
    """
    # One row per class, read once: each step below would else count the classes again.
    balance = class_balance(rows.select(F.col(label_col).alias("label"))).collect()
    classes = sorted((c for c in balance if c["label"] is not None), key=lambda c: c["label"])
    n = sum(c["row_count"] for c in classes)
    shared = [c for c in TERM_VECTORS if c in rows.columns]
    labelled = rows.where(F.col(label_col).isNotNull()).select(text_col, label_col, *shared)
    # Spread by text; adaptive execution then sizes the partitions by their bytes. Shared vectors stay where they are.
    data = labelled if shared else with_hashed_terms(labelled.repartition(text_col), text_col).cache()
    stages = [
        *_smoothed_idf(data),
        Normalizer(inputCol="_word_tfidf", outputCol="_word_vec", p=2.0),
        Normalizer(inputCol="_char_tfidf", outputCol="_char_vec", p=2.0),
        VectorAssembler(inputCols=["_word_vec", "_char_vec"], outputCol="_features"),
    ]
    indexer = StringIndexerModel.from_labels([c["label"] for c in classes], inputCol=label_col, outputCol="_label_idx")
    features = indexer.transform(PipelineModel(stages).transform(data))
    # Buckets that are the same in every text, most of them empty, would only make each iteration longer.
    used = VarianceThresholdSelector(featuresCol="_features", outputCol="_used", varianceThreshold=0.0).fit(features)
    # Checkpointed, since each iteration would else send the plan of all steps above to the executors again.
    ensure_checkpoint_dir(rows.sparkSession)
    weight = F.get(F.lit([c["class_weight"] for c in classes]), F.col("_label_idx").cast("int"))
    features = used.transform(features).select("_used", "_label_idx", weight.alias("class_weight")).checkpoint()
    lr = LogisticRegression(featuresCol="_used", labelCol="_label_idx", weightCol="class_weight",
                            family="multinomial", regParam=1.0 / (cfg.c * n), elasticNetParam=0.0,
                            standardization=False, maxIter=cfg.max_iter, tol=cfg.tol,
                            predictionCol="_pred_idx", probabilityCol="_prob", rawPredictionCol="_raw")
    lr_model = lr.fit(features)
    if lr_model.summary.totalIterations >= cfg.max_iter:
        log.warning("The classifier did not converge in %d iterations", cfg.max_iter)
    if not shared:
        data.unpersist()
    decode = IndexToString(inputCol="_pred_idx", outputCol="prediction", labels=indexer.labels)
    return PipelineModel([*stages, used, lr_model, decode])


def _class_finder(model: PipelineModel) -> Callable[..., Column]:
    """Function of the columns of :func:`_term_columns` that gives the number of the class ``model`` predicts.

    It does the steps of :func:`fit_text_classifier` on whole batches of texts, so no vectors are passed between them.
    """
    word_idf, char_idf, *_, used, regression, _ = model.stages
    idf = [step.getScalingVec().toArray() for step in (word_idf, char_idf)]
    chosen, known = np.array(used.selectedFeatures), regression.coefficientMatrix.toArray()
    intercepts = regression.interceptVector.toArray()

    @F.arrow_udf("int")
    def best_class(buckets: pa.Array, sizes: pa.Array, texts: pa.Array) -> pa.Array:
        coefficients = np.zeros((len(intercepts), 2 * HASHED_TERMS))
        coefficients[:, chosen] = known
        margins = np.repeat(intercepts[:, None], len(texts), axis=1)
        blocks = np.split(coefficients, 2, axis=1)
        for places, scale, block in zip((_word_places(buckets, sizes), _char_places(texts)), idf, blocks):
            places, counts = np.unique(places, return_counts=True)
            text, bucket = np.divmod(places, HASHED_TERMS)
            weights = (1 + np.log(counts)) * scale[bucket]
            weights /= np.sqrt(np.bincount(text, weights**2, len(texts)))[text]
            for margin, of_class in zip(margins, block):
                margin += np.bincount(text, weights * of_class[bucket], len(texts))
        return pa.array(margins.argmax(axis=0).astype(np.int32))

    return best_class


def predict(model: PipelineModel, df: DataFrame, out_col: str, text_col: str = "normalized_reason") -> DataFrame:
    """Add ``out_col`` with the model's label; intermediate feature columns are dropped."""
    if set(TERM_VECTORS) <= set(df.columns):
        return model.transform(df).select(*df.columns, F.col("prediction").alias(out_col))
    found = _class_finder(model)("_words", F.size("_words"), "_squeezed")
    return _term_columns(df, text_col).select(*df.columns, F.get(F.lit(model.stages[-1].getLabels()), found).alias(out_col))


def out_of_fold_predictions(folded: DataFrame, k: int, text_col: str = "normalized_reason",
                            cfg: ClassifierConfig = ClassifierConfig(),
                            parallelism: int | None = None) -> DataFrame:
    """Each row predicted by a model (features included) fitted on the other k-1 folds.

    The k fits are independent, so up to ``parallelism`` of them (default k) are submitted from
    concurrent driver threads, as Spark ML's cross-validation does. Each optimiser iteration is a
    short distributed job, so overlapping the fits keeps the executors busy. Every fit is the
    same deterministic job as when run alone.
    """
    def fit_fold(f: int) -> DataFrame:
        model = fit_text_classifier(folded.where(F.col("fold") != f), text_col, "label", cfg)
        return predict(model, folded.where(F.col("fold") == f), "predicted", text_col)

    workers = max(1, min(k, parallelism or k))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(inheritable_thread_target(fit_fold), range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- metrics

def classification_metrics(pairs: DataFrame, label_col: str = "label", pred_col: str = "predicted",
                           classes_from_predictions: bool = True) -> DataFrame:
    """One row: row_count, class_count (distinct labels), accuracy, macro_f1, weighted_f1.

    Per-class F1 over the label classes (and the predicted classes if requested); undefined
    precision/recall/F1 count 0.
    """
    p = pairs.select(F.col(label_col).alias("y"), F.col(pred_col).alias("p"))
    support = p.groupBy(F.col("y").alias("cls")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("y") == F.col("p")).alias("tp"))
    predicted = p.groupBy(F.col("p").alias("cls")).agg(F.count(F.lit(1)).alias("pred_n"))
    how = "full" if classes_from_predictions else "left"
    per = support.join(predicted, "cls", how).where(F.col("cls").isNotNull()).fillna(
        0, subset=["support", "tp", "pred_n"])
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred_n")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0)))
    return per.agg(
        F.sum("support").cast("bigint").alias("row_count"),
        F.count_if(F.col("support") > 0).cast("bigint").alias("class_count"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def methods(reason_model: PipelineModel | None, tone_model: PipelineModel | None) -> tuple[str, str]:
    """Names of the methods that give reason and tone with these models."""
    return ("tfidf_logistic" if reason_model is not None else "rule_based",
            "tfidf_logistic" if tone_model is not None else "not_trained")


def apply_model(model: PipelineModel | None, lines: DataFrame, out_col: str) -> DataFrame:
    """Score lines whose normalized_reason is non-blank; others (and all, without model) null."""
    if model is None:
        return lines.withColumn(out_col, F.lit(None).cast("string"))
    return predict(model, lines, out_col).withColumn(
        out_col, F.when(~_blank(F.col("normalized_reason")), F.col(out_col)))
