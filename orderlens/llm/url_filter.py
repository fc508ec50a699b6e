"""URL filter: hand-written rules first, then a logistic regression on character n-grams.

Host and path are cut into hashed 3- to 5-grams of characters, kept apart from each other. A small
labelled table of URLs trains the model, which then decides on every URL that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.wordarrays import without

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16
ADDED = ["host", "path", "rule", "score", "verdict"]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def grams(df: DataFrame) -> DataFrame:
    """df with ``_grams``: the character n-grams of its columns host and path, borders marked."""
    def of(part: str, mark: str) -> list[str]:
        text = f"concat('^', lower({part}), '$')"
        return [f"transform(sequence(1, greatest(1, length({text}) - {n - 1})), i -> concat('{mark}', substring({text}, i, {n})))"
                for n in GRAM_SIZES]
    return df.withColumn("_grams", F.expr(f"concat({', '.join(of('host', 'h') + of('path', 'p'))})"))


def train(labelled: DataFrame, url: str = "url", label: str = "blocked", penalty: float = 1e-3) -> PipelineModel:
    """The model for a small table of URLs with a 0/1 label; rows with a null label are left out.

    Raises ValueError unless both labels occur.
    """
    host, path = host_and_path(url)
    rows = grams(labelled.where(F.col(label).isNotNull()).select(
        host.alias("host"), path.alias("path"), F.col(label).cast("double").alias("_label")))
    if rows.select("_label").distinct().count() < 2:
        raise ValueError("the labelled URLs need both accepted and blocked ones")
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=penalty, standardization=False,
                           probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction"),
    ]).fit(rows)


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits columns host and path, else null.

    A rule is written ``host/path`` and fits its host and all subdomains, if the path starts with its
    own. Of rules of one length the last in alphabetical order wins. The list is a policy that people
    write: it becomes part of the query plan.
    """
    fits = []
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        hit = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fits.append(F.when(hit, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def filter_urls(df: DataFrame, url: str, rules: Sequence[tuple[str, str]], model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """df with host, path, rule, score (of the model) and verdict (``allow`` or ``block``).

    Null URLs and those without ``://`` have an empty host and path, and the model judges them too.
    Columns named like the new ones are replaced.
    """
    host, path = host_and_path("_url")
    parts = without(df.withColumn("_url", F.col(url)), ADDED).withColumn("host", host).withColumn("path", path)
    scored = model.transform(grams(parts)).withColumn("score", vector_to_array("_probability")[1])
    return scored.withColumn("_rule", matching_rule(rules)).withColumn("rule", F.col("_rule.rule")).withColumn(
        "verdict", F.coalesce("_rule.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow"))).drop(
        "_url", "_grams", "_features", "_probability", "_raw", "_prediction", "_rule")
