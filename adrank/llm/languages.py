"""Language identification as a mixture of languages.

A text is taken as a mixture: each of its letter trigrams comes from one language, in unknown
proportions. Expectation-maximisation finds the proportions that make the text likeliest under the
trigram model of each language. Every further language fits any text a little better, so the set of
languages is chosen by likelihood minus a penalty for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.batches import ROWS, map_slices, record, table, texts_of

BINS = 2**15  # trigrams are hashed into so many bins
PENALTY = 3.0  # per language, times the logarithm of the number of trigrams
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Trigrams of letters and single gaps by bin; None for a text without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = letters[points]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of other characters only the first after a letter stays, as a gap
    points = np.concatenate([[0], np.where(letter, points, 0)[keep], [0]]).astype(np.uint32)
    mixed = (points[:-2] * np.uint32(0x9E3779B1)) ^ (points[1:-1] * np.uint32(0x85EBCA77)) ^ (points[2:] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 15), minlength=BINS)


def trigram_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang) and the probability of each bin (bins x languages), from all rows.

    Rows without text or language are left out. The driver gets one number per language and bin.
    """
    def run(batches):
        letters, counts = letter_table(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                for text, lang in zip(texts_of(part, 0), part.column(1).to_pylist()):
                    if (found := trigram_counts(text, letters)) is not None:
                        counts[lang] = counts.get(lang, 0) + found
        for lang, n in counts.items():
            bins = np.flatnonzero(n)
            yield record({"lang": [lang] * len(bins), "bin": bins.astype(np.int32), "n": n[bins]})

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sums = known.mapInArrow(run, "lang string, bin int, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(sums.column("lang").to_pylist()))
    counts = np.full((BINS, len(names)), 0.5)
    place = {name: i for i, name in enumerate(names)}
    counts[sums.column("bin").to_numpy(), [place[x] for x in sums.column("lang").to_pylist()]] += sums.column("n").to_numpy()
    return names, counts / counts.sum(0)


def mixture(counts: np.ndarray, likelihood: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``likelihood`` (entries x languages), and the log-likelihood."""
    share, total = np.full(likelihood.shape[1], 1 / likelihood.shape[1]), counts.sum()
    for _ in range(rounds):
        new = share * ((counts / (likelihood @ share)) @ likelihood) / total
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    return share, float(counts @ np.log(likelihood @ share))


def language_shares(counts: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Proportion of each language in a text's trigram ``counts``; 0 for those that the penalty leaves out."""
    bins = np.flatnonzero(counts)
    n, likelihood = counts[bins].astype(float), models[bins]
    penalty = PENALTY * np.log(n.sum() + 1)
    share, fit = mixture(n, likelihood)
    order = np.argsort(-share, kind="stable")
    best, shares = -np.inf, share
    for size in range(1, len(order) + 1):
        chosen = order[:size]
        own, value = (np.ones(1), float(n @ np.log(likelihood[:, chosen[0]]))) if size == 1 else mixture(n, likelihood[:, chosen])
        if value - penalty * size > best:
            best, shares = value - penalty * size, np.zeros(len(order))
            shares[chosen] = own
        if fit - penalty * (size + 1) <= best:  # no larger set can win
            break
    return shares


def identify_languages(docs: DataFrame, names: list[str], models: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score, shares) per row of ``docs`` (doc_id, text).

    ``shares`` maps each language found to its proportion, ``score`` is the largest. A null text, one
    without letters, and any text if no language is known, is ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        letters = letter_table()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            for text in texts_of(batch, 1):
                counts = trigram_counts(text, letters) if names else None
                if counts is None:
                    found.append((UNKNOWN, 0.0, []))
                    continue
                shares = language_shares(counts, model.value)
                top = int(shares.argmax())
                found.append((names[top], min(1.0, float(shares[top])), [(names[i], float(shares[i])) for i in np.flatnonzero(shares)]))
            kinds = pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64())
            return record({"doc_id": batch.column(0)} | dict(zip(("lang_pred", "score", "shares"), map(pa.array, zip(*found), kinds))))

        return step

    return map_slices(docs.select("doc_id", "text"), start, "doc_id bigint, lang_pred string, score double, shares map<string, double>")


def held_out_for_languages():
    """Rows that no model learns from; a fifth of all."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, from models that never saw held-out ones."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    found = identify_languages(docs, *trigram_models(docs.where(~held_out_for_languages())))
    return found.select("doc_id", held_out_for_languages().alias("held_out"), "lang_pred", "score", "shares")
