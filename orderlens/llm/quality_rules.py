"""Quality rules whose cut-offs follow each language and source instead of being fixed.

Every text gets simple counts (:func:`text_statistics`). Rates derived from them are summarised per
language and source in mergeable quantile sketches (KLL), and a text is rejected when a rate lies
far outside the middle half of its own group. The fewer texts a group has, the more its quartiles lean on
those of its language, and these on those of all texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.wordarrays import SPACES, TextBlock, in_text, ngrams, running_total, with_text_columns, without
from orderlens.session import work_path

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_marks long, n_capitals long")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_MARKS = np.zeros(256, bool)
_MARKS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[ord("A"):ord("Z") + 1] = True

# Rate, the side on which it can be bad, and the least distance from the quartile that counts as far.
RATES = {
    "symbol_rate": ("n_symbols / n_words", "high", 0.05),
    "mark_rate": ("n_marks / n_words", "high", 0.15),
    "capital_rate": ("n_capitals / word_chars", "high", 0.1),
    "repeat_rate": ("n_repeat_words / n_words", "high", 0.3),
    "dup_line_rate": ("n_dup_lines / n_words", "high", 0.1),
    "word_length": ("word_chars / n_words", "both", 1.0),
}


def statistics_of(block: TextBlock) -> list[np.ndarray]:
    """The figures of STATISTICS for each text of a block."""
    starts, ends, texts = block.words()
    in_word = ~SPACES[block.data]
    first_bytes = (block.data & 0xC0) != 0x80

    line_starts, line_ends = block.lines()
    word_total = running_total(in_word)
    full = word_total[line_ends] > word_total[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_texts = block.text_of(line_starts)
    distinct, first = np.unique(in_text(block.hashes(line_starts, line_ends), line_texts), return_index=True)
    dup_lines = block.count(line_texts) - block.count(line_texts[first])

    windows, at = ngrams(block.hashes(starts, ends), texts, 3)
    order = np.argsort(windows := in_text(windows, texts[at]))
    same = windows[order][1:] == windows[order][:-1]
    again = at[order][np.append(same, False) | np.append(False, same)] if len(at) else at
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + 3, -1)
    repeated = np.cumsum(covered)[:-1] > 0

    return [block.count(texts), block.total(in_word & first_bytes), block.total(_SYMBOLS[block.data]), dup_lines,
            block.count(texts[repeated]), block.total(_MARKS[block.data]), block.total(_CAPITALS[block.data])]


def text_statistics(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """df with the columns of STATISTICS, over whole texts; null counts as empty (all zeros).

    Words are runs without ASCII white space. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in 3-word windows that occur twice or more, ``n_marks`` ASCII
    punctuation and ``n_capitals`` A to Z.
    """
    return with_text_columns(df, text, STATISTICS, statistics_of, keep)


def base_failure() -> Column:
    """Fixed minimum: too few words, or more than half of them repeated."""
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")


def group_limits(stats: DataFrame, language: str, source: str, reach: float = 3.0, borrowed: int = 50) -> DataFrame:
    """Lowest and highest accepted rate for each (language, source), one row a group.

    A limit lies ``reach`` times the distance between the quartiles beyond the nearer quartile, and
    at least the rate's own least distance. A quartile is the mean of the group's own, weighted by its
    number of texts, and its language's, which weighs as much as ``borrowed`` texts; a language leans on
    all texts in the same way. Only texts that pass :func:`base_failure` count.
    """
    rates = stats.where(~base_failure()).select(
        F.col(language).alias("_language"), F.col(source).alias("_source"),
        *(F.expr(f"double({rule})").alias(name) for name, (rule, _, _) in RATES.items()))
    groups = rates.groupBy("_language", "_source").agg(
        F.count("*").alias("_n"), *(F.kll_sketch_agg_double(name).alias(name) for name in RATES))

    def merged(keys: list[str], label: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("_n").alias(f"_n{label}"), *(
            F.kll_merge_agg_double(name).alias(name + label) for name in RATES)).withColumnsRenamed(
            {k: k + label for k in keys})

    by_language, overall = merged(["_language"], "_l"), merged([], "_a")
    joined = groups.join(by_language, groups["_language"].eqNullSafe(by_language["_language_l"]), "left").join(
        F.broadcast(overall))

    def quartile(name: str, q: float) -> str:
        found = f"kll_sketch_get_quantile_double({name}_a, {q}D)"
        for label in ("_l", ""):
            found = f"((_n{label} * kll_sketch_get_quantile_double({name}{label}, {q}D) + {borrowed} * {found}) / (_n{label} + {borrowed}))"
        return found

    limits = []
    for name, (_, side, least) in RATES.items():
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        margin = f"greatest({reach} * ({high} - {low}), {least})"
        limits += [F.expr(f"{low} - {margin}" if side == "both" else "double('-Infinity')").alias(f"{name}_min"),
                   F.expr(f"{high} + {margin}").alias(f"{name}_max")]
    return joined.select("_language", "_source", *limits)


def judge(stats: DataFrame, bounds: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """stats with ``base_failed``, ``kept`` and ``failed_rates`` (the rates outside their group's limits).

    ``stats`` must hold the columns of :func:`text_statistics`, ``bounds`` comes from :func:`group_limits`:
    one row a (language, source) pair; Spark chooses the join. Null languages and sources form groups of
    their own.
    """
    stats = without(stats, ["base_failed", "kept", "failed_rates"])
    judged = stats.join(bounds, stats[language].eqNullSafe(bounds["_language"]) & stats[source].eqNullSafe(bounds["_source"]), "left")
    failed = [F.when(F.expr(f"({rule}) not between {name}_min and {name}_max"), F.lit(name)) for name, (rule, _, _) in RATES.items()]
    return judged.select(
        *(stats[f"`{c}`"] for c in stats.columns), base_failure().alias("base_failed"),
        F.when(base_failure(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*failed))).alias("failed_rates"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rates") == 0))


def keep_good(df: DataFrame, text: str, language: str = "lang", source: str = "source") -> DataFrame:
    """The rows of df that pass all rules, with its columns unchanged.

    Null, empty and short texts fail; repeated rows all pass or all fail. The limits are stored below the
    checkpoint folder first. Spark then knows their size, and needn't shuffle the texts if they are few.
    """
    path = work_path(df.sparkSession, "quality_limits")
    group_limits(text_statistics(df, text, [language, source]), language, source).write.parquet(path)
    bounds = df.sparkSession.read.parquet(path)
    renamed = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("_row"), F.col(text).alias("_text"),
                        F.col(language).alias("_lang"), F.col(source).alias("_from"))
    return judge(text_statistics(renamed, "_text", ["_row", "_lang", "_from"]), bounds, "_lang", "_from").where("kept").select("_row.*")
