"""Toxicity scores by weak supervision.

Many weak voters look at a text: terms of a seed lexicon, terms and word beginnings that labelled
toxic texts have far more often than others, and patterns such as shouting. No voter is reliable,
and many overlap. A generative model estimates from how they agree how often each fires on toxic
and on clean texts, and which of them fire together beyond that, so that correlated voters share
one say. Its posterior labels then train a linear classifier over terms, which scores all texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.batches import keep_rows, map_slices, record, table, texts_of

#: Insults that start the lexicon.
SEED_LEXICON = tuple("""
    bastard clown coward creep disgusting dumb filth fool freak garbage hate idiot idiotic imbecile jerk kill loser
    lunatic moron moronic pathetic pig rat scum shut stupid trash ugly vermin vile worthless
""".split())
#: Patterns that vote: shouting, masked letters, rows of exclamation marks.
PATTERNS = (re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"), re.compile(r"\b[A-Za-z]\*{2,}"), re.compile(r"!{3,}"))
THRESHOLD = 0.3  # scores from here on count as toxic
CORRELATED = 0.2  # beyond chance
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier: weights by term number (``term_ids``), and a bias."""

    weights: dict[int, float]
    bias: float


@dataclass(frozen=True)
class FitLimits:
    sample_rows: int = 20_000  # labelled rows that the model is fitted on, at most
    min_rows: int = 4  # of the sample that hold a term
    min_lift: float = 60.0  # of a term's rate in toxic texts over that in others
    voters: int = 300


def term_ids(word: str) -> tuple[int, ...]:
    """Numbers of the terms in a word: itself, and its first four and five letters."""
    data = word.encode()
    return (zlib.crc32(data), *[zlib.crc32(word[:n].encode(), 1) for n in (4, 5) if len(word) > n])


def words_in(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def label_posteriors(votes: np.ndarray, silent: np.ndarray, start: np.ndarray, balance: float, rounds: int = 30) -> np.ndarray:
    """P(toxic) per row of ``votes`` (rows x voters, fired or not) by expectation-maximisation from ``start``.

    A voter that does not fire abstains: toxic texts of one language hold no terms of another. Only
    the silence of all lexicon voters tells something: ``silent`` is one more voter. ``balance`` is the share of toxic texts.
    """
    p = start.astype(float)
    votes = np.column_stack([votes, silent])
    for _ in range(rounds):
        clean = 1 - p
        rate = np.array([(clean @ votes + 0.01) / (clean.sum() + 1), (p @ votes + 0.01) / (p.sum() + 1)]).clip(1e-6, 1)
        # Voters that fire on the same text share their say by what they have in common beyond the class.
        rest = votes - np.outer(p, rate[1]) - np.outer(clean, rate[0])
        spread = np.sqrt((rest**2).sum(0)).clip(1e-9)
        together = np.abs(rest.T @ rest / np.outer(spread, spread))
        say = votes / (votes @ np.where(together > CORRELATED, together, 0)).clip(1)
        odds = np.log(balance / (1 - balance)) + say @ np.log(rate[1] / rate[0])
        new = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        if np.abs(new - p).max() < 1e-4:
            break
        p = new.clip(1e-9, 1 - 1e-9)
    return p


def logistic_fit(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, n_columns: int, penalty: float = 1e-4,
                 rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on (row, column) entries that are 1, for soft targets."""
    w, g2 = np.zeros(n_columns + 1), np.full(n_columns + 1, 1e-8)
    for _ in range(rounds):  # full gradients with steps scaled per weight
        score = np.bincount(rows, w[columns], len(target)) + w[-1]
        miss = (1 / (1 + np.exp(-score.clip(-30, 30))) - target) / len(target)
        gradient = np.append(np.bincount(columns, miss[rows], n_columns), miss.sum())
        gradient[:-1] += penalty * w[:-1]
        g2 += gradient**2
        w -= 0.5 * gradient / np.sqrt(g2)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, limits: FitLimits = FitLimits()) -> ToxicityModel:
    """Fit on at most ``sample_rows`` rows of ``labels`` (doc_id, toxic), picked evenly by a hash of doc_id.

    Rows without a label or text are left out. Without toxic rows every text scores 0.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(limits.sample_rows)

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            terms, patterns = [], []
            for text in texts_of(batch, 0):
                terms.append(np.array(sorted({t for w in words_in(text) for t in term_ids(w)}), np.uint32).tobytes())
                patterns.append(sum(1 << i for i, p in enumerate(PATTERNS) if p.search(text)))
            return record({"toxic": batch.column(1), "terms": pa.array(terms, pa.binary()), "patterns": pa.array(patterns, pa.int32())})

        return step

    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    seen = map_slices(rows, start, "toxic int, terms binary, patterns int").toArrow()
    sets = [np.frombuffer(t, np.uint32) for t in seen.column("terms").to_pylist()]
    patterns = seen.column("patterns").to_numpy()[:, None] >> np.arange(len(PATTERNS)) & 1
    return fit_sample(sets, patterns, seen.column("toxic").to_numpy() > 0, limits)


def fit_sample(sets: list[np.ndarray], patterns: np.ndarray, toxic: np.ndarray, limits: FitLimits) -> ToxicityModel:
    """Fit on term numbers and fired patterns per text; the labels choose the terms that vote."""
    if not toxic.any():
        return ToxicityModel({}, -30.0)
    found, bad = np.unique(np.concatenate([s for s, t in zip(sets, toxic) if t]), return_counts=True)
    seeds = np.isin(found, [zlib.crc32(w.encode()) for w in SEED_LEXICON])
    terms, bad = found[(bad >= limits.min_rows) | seeds], bad[(bad >= limits.min_rows) | seeds]
    seeds = np.isin(terms, found[seeds])
    held = [s[terms[np.searchsorted(terms, s).clip(max=len(terms) - 1)] == s] for s in sets] if len(terms) else [s[:0] for s in sets]
    owner, column = np.repeat(np.arange(len(sets)), [len(s) for s in held]), np.searchsorted(terms, np.concatenate(held))
    lift = (bad + 0.1) / toxic.sum() / ((np.bincount(column, minlength=len(terms)) - bad + 0.1) / max(1, (~toxic).sum()))
    chosen = np.flatnonzero((lift >= limits.min_lift) & (bad >= limits.min_rows) | seeds)
    chosen = chosen[np.argsort(-(bad[chosen] * np.log(lift[chosen])), kind="stable")]
    place = np.full(len(terms), -1)
    place[chosen] = np.arange(len(chosen))
    entry = place[column] >= 0
    owner, column = owner[entry], place[column[entry]]
    n = min(len(chosen), limits.voters)
    votes = np.zeros((len(sets), n + len(PATTERNS)))
    votes[owner[column < n], column[column < n]] = 1
    votes[:, n:], silent = patterns, ~votes[:, :n].any(1)
    posterior = label_posteriors(votes, silent, np.where(silent, 0.01, 0.9), min(0.5, toxic.mean()))
    weights, bias = logistic_fit(owner, column, posterior, len(chosen))
    return ToxicityModel(dict(zip(terms[chosen].tolist(), weights.tolist())), bias)


def scorer(model: ToxicityModel) -> Callable[[str], float]:
    """A function that scores one text from 0 to 1. It remembers the terms in up to 200,000 words."""
    known: dict[str, tuple[int, ...]] = {}  # most words hold none of the model's terms

    def score(text: str) -> float:
        words = words_in(text)
        new = words.difference(known)
        if len(known) + len(new) > 200_000:
            known.clear()
            new = words
        for word in new:
            known[word] = tuple(t for t in term_ids(word) if t in model.weights)
        terms = {t for found in filter(None, map(known.__getitem__, words)) for t in found}
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(map(model.weights.__getitem__, terms)) + model.bias))))

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text); a null text counts as empty and gets the bias alone."""
    def start():
        score = scorer(model)
        return lambda batch: record({"doc_id": batch.column(0), "score": pa.array(map(score, texts_of(batch, 1)), pa.float64())})

    return map_slices(docs.select("doc_id", "text"), start, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    def start():
        score = scorer(model)
        return lambda text: score(text) < threshold

    return keep_rows(docs, start)


def held_out_for_toxicity():
    """Rows whose labels are never learned from; a quarter of all."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(True))


def learned(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model fitted without held-out rows."""
    return fit(docs, labels.where(~held_out_for_toxicity()))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the labels of held-out ones."""
    docs, labels = table(spark, tables_dir, "documents", "doc_id", "text"), table(spark, tables_dir, "labels", "doc_id", "toxic")
    scored = toxicity_scores(docs, learned(docs, labels))
    return scored.select("doc_id", held_out_for_toxicity().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
