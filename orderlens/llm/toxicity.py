"""Toxicity scores from a lexicon that tolerates misspellings, with a look at each term's context.

The lexicon is learnt: words that labelled toxic texts hold and clean ones don't. Its trie is
intersected with Levenshtein automata for one edit, compiled into a single transition table that
runs over all words of a block at once. A digit or sign inside a word stands for the letter it hides
(id1ot) or for none (block-head). Hits between a pair of quotation marks count apart from plain ones, and
so do hits close to other hits. A logistic regression on these few counts gives the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.totals import mark_examples
from orderlens.llm.wordarrays import TextBlock, running_total, with_text_columns

WINDOW_CHARS = 80
MIN_LETTERS_TO_MISSPELL = 5
FEATURES = ["terms", "plain_hits", "misspelt_hits", "disguised_hits", "quoted_hits", "close_hits", "hit_rate"]

_TABLE = 0x250
_LETTER = np.array([chr(c).isalpha() for c in range(_TABLE)])
_LOWER = np.array([ord(chr(c).lower()[0]) for c in range(_TABLE)], np.uint32)
_DIGITS = np.array([chr(c) in "0123456789@$" for c in range(_TABLE)])
_SIGNS = np.array([chr(c) in "0123456789@$!*#+-_.|" for c in range(_TABLE)])
_QUOTES = np.array([ord(c) for c in "\"«»“”„‹›"], np.uint32)


class TermAutomaton:
    """Accepts each term, and with one edit those long enough to misspell."""

    def __init__(self, terms: list[str]):
        self.terms = list(dict.fromkeys(terms))
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for number, term in enumerate(self.terms):
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends[node] = number
        self.alphabet = sorted({c for term in self.terms for c in term})

        def state(reached: dict[int, int]) -> tuple:
            for node, edits in list(reached.items()):
                if edits == 0:  # a letter of the term is missing in the text
                    for child in children[node].values():
                        reached.setdefault(child, 1)
            return tuple(sorted(reached.items()))

        def step(now: tuple, c: str | None) -> tuple:
            reached: dict[int, int] = {}
            for node, edits in now:
                if c in children[node]:
                    child = children[node][c]
                    reached[child] = min(edits, reached.get(child, 1))
                if edits == 0:  # another letter instead, or one too many
                    for child in (node, *children[node].values()):
                        reached.setdefault(child, 1)
            return state(reached)

        begin = state({0: 0})
        numbers, rows, self.accepted, self.edits = {(): 0, begin: 1}, [], [], []
        for now in (todo := [(), begin]):
            row = []
            for c in (None, *self.alphabet):  # None: any letter that no term has
                then = step(now, c)
                if then not in numbers:
                    numbers[then] = len(numbers)
                    todo.append(then)
                row.append(numbers[then])
            rows.append(row)
            found = min(((edits, ends[node]) for node, edits in now if node in ends and (
                not edits or len(self.terms[ends[node]]) >= MIN_LETTERS_TO_MISSPELL)), default=(0, -1))
            self.edits.append(found[0])
            self.accepted.append(found[1])
        self.table, self.accepted, self.edits = np.array(rows, np.int32), np.array(self.accepted), np.array(self.edits)
        self.symbols = np.zeros(0x110000, np.uint8 if len(self.alphabet) < 256 else np.uint16)
        for k, c in enumerate(self.alphabet):
            self.symbols[ord(c)] = k + 1

    def __getstate__(self) -> list[str]:
        return self.terms

    def __setstate__(self, terms: list[str]) -> None:
        self.__init__(terms)

    def find(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word number, term number, edits) of the words that the automaton accepts, in order."""
        words, states = np.arange(len(starts)), np.ones(len(starts), np.int32)
        found = []
        for k in range(max(map(len, self.terms), default=-1) + 1):
            full = starts[words] + k < ends[words]
            words = words[full]
            states = self.table[states[full], self.symbols[codes[starts[words] + k]]]
            alive = states > 0
            words, states = words[alive], states[alive]
            hit = (ends[words] == starts[words] + k + 1) & (self.accepted[states] >= 0)
            found.append((words[hit], self.accepted[states[hit]], self.edits[states[hit]]))
        if not found:
            return tuple(np.zeros((3, 0), np.int64))
        words, terms, edits = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(words)
        return words[order], terms[order], edits[order]


def disguised_words(codes: np.ndarray, letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the words with a digit or sign between letters, or a digit before the first one."""
    text_edge = np.zeros(len(codes) + 1, bool)
    text_edge[offsets] = True
    after_letter = np.append(False, letters[:-1])[:len(codes)] & ~text_edge[:-1]
    before_letter = np.append(letters[1:], False)[:len(codes)] & ~text_edge[1:]
    glue = _SIGNS[codes] & ~letters & before_letter & (after_letter | _DIGITS[codes])
    inside = letters | glue
    text_edge[1:-1] |= inside[1:] != inside[:-1]
    edges = np.flatnonzero(text_edge)
    glued = running_total(glue)
    full = glued[edges[1:]] > glued[edges[:-1]]
    return edges[:-1][full], edges[1:][full]


def features(block: TextBlock, automaton: TermAutomaton) -> list[np.ndarray]:
    """The counts named in FEATURES for each text, on a logarithmic scale."""
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    offsets = running_total((block.data & 0xC0) != 0x80)[block.offsets]
    simple = np.minimum(codes, _TABLE - 1)
    letters = np.where(codes < _TABLE, _LETTER[simple], (codes < 0x2000) | (codes > 0x206F))
    codes = np.where(codes < _TABLE, _LOWER[simple], codes)
    edges = np.zeros(len(codes) + 1, bool)
    edges[offsets] = True
    edges[1:-1] |= letters[1:] != letters[:-1]
    edges = np.flatnonzero(edges)
    full = letters[edges[:-1]] if len(codes) else np.zeros(0, bool)
    starts, ends = edges[:-1][full], edges[1:][full]

    words, terms, edits = automaton.find(codes, starts, ends)
    hidden_starts, hidden_ends = disguised_words(simple, letters, offsets)
    hidden, more_terms, _ = automaton.find(codes, hidden_starts, hidden_ends)
    open_hits = np.searchsorted(starts[words], hidden_ends[hidden]) > np.searchsorted(starts[words], hidden_starts[hidden])
    hidden, more_terms = hidden[~open_hits], more_terms[~open_hits]
    # From here on, starts and ends are those of the hits, in order of their texts.
    n_words = block.count(np.searchsorted(offsets, starts, "right") - 1)
    starts, ends = np.append(starts[words], hidden_starts[hidden]), np.append(ends[words], hidden_ends[hidden])
    terms, edits = np.append(terms, more_terms), np.append(edits, np.full(len(hidden), 2))
    order = np.argsort(starts, kind="stable")
    starts, ends, terms, edits = starts[order], ends[order], terms[order], edits[order]
    texts = np.searchsorted(offsets, starts, "right") - 1
    marks = running_total(np.isin(codes, _QUOTES))
    # Marks pair up within a line: a hit is quoted behind an odd number of them, with another one to come.
    breaks = np.append(0, np.union1d(offsets, np.flatnonzero(codes == 0x0A)))
    line = breaks[np.searchsorted(breaks, starts, "right") - 1]
    inside = (marks[starts] - marks[line]) % 2 == 1
    before = marks[starts] - marks[np.maximum(starts - WINDOW_CHARS, offsets[texts])]
    after = marks[np.minimum(ends + WINDOW_CHARS, offsets[texts + 1])] - marks[ends]
    quoted = inside & (before > 0) & (after > 0)
    near = np.append(False, (np.diff(starts) <= WINDOW_CHARS) & (np.diff(texts) == 0)) if len(starts) else quoted
    distinct = np.unique(texts * (len(automaton.terms) + 1) + terms) // (len(automaton.terms) + 1)
    counts = [block.count(distinct), *(block.count(texts[x]) for x in (~quoted & (edits == 0), ~quoted & (edits == 1), ~quoted & (edits == 2), quoted, near))]
    rate = 1000 * block.count(texts) / np.maximum(1, n_words)
    return [np.log1p(x) for x in (*counts, rate)]


def learn_lexicon(labelled: DataFrame, text: str, toxic: str, most: int = 5_000) -> list[str]:
    """Words (lower case) typical of toxic texts: at most ``most``, the most frequent first.

    At least 3 in 4 texts with the word must be toxic, and at least 3 texts and 1 in 200 toxic ones.
    """
    texts = labelled.select(F.lower(text).alias("text"), F.col(toxic).alias("toxic")).dropDuplicates(["text"])
    total = texts.agg(F.sum("toxic")).first()[0] or 0
    words = texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(\p{L}{3,})")))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    kept = counts.where((F.col("bad") >= max(3, total / 200)) & (F.col("bad") >= 0.75 * (F.col("n") + 1)))
    return [r.word for r in kept.orderBy(F.desc("bad"), "word").limit(most).collect()]


def toxicity_scores(df: DataFrame, text: str, key: str, labels: DataFrame, label: str, max_labelled: int = 20_000,
                    threshold: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """df with ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``threshold``), over whole texts.

    ``labels`` holds keys with a 0/1 column ``label``; null labels are left out, and at most
    ``max_labelled`` rows, chosen by hash, train the lexicon and the model. Null and empty texts have no
    hits. Without both labels the score is the share of toxic labels for every text (0 without any).
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    examples = mark_examples(usable.select(key, F.col(label).cast("int").alias("_toxic")), key, usable, max_labelled).where(
        "_is_example").groupBy(key).agg(F.max("_toxic").alias("_toxic"))
    training = df.select(key, text).join(F.broadcast(examples), key).select(text, "_toxic").checkpoint()
    share = training.agg(F.avg("_toxic")).first()[0] or 0.0
    automaton = TermAutomaton(learn_lexicon(training, text, "_toxic") if 0 < share < 1 else [])
    shared = df.sparkSession.sparkContext.broadcast(automaton)
    columns = ", ".join(f"{f} double" for f in FEATURES)
    weights, intercept = np.zeros(len(FEATURES)), np.log(max(share, 1e-6) / max(1 - share, 1e-6))
    if automaton.terms:
        rows = with_text_columns(training, text, columns, lambda block: features(block, shared.value), ["_toxic"])
        model = LogisticRegression(labelCol="_toxic", regParam=1e-4).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        weights, intercept = model.coefficients.toArray(), model.intercept

    def compute(block: TextBlock) -> list[np.ndarray | pa.Array]:
        logit = intercept + sum(w * x for w, x in zip(weights, features(block, shared.value)))
        score = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        return [score, (score >= threshold).astype(np.int32)]

    return with_text_columns(df, text, "score double, predicted int", compute, keep)
