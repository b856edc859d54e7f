"""Quality rules: how far a document's characters and words stray from its language.

A language reference holds two histograms over all documents of one language: classes of
characters, and its most common words (with one bin for all others). A document is compared with
each reference by the Jensen-Shannon distance (0: equal, 1: nothing in common), and judged by the
nearest one, so no language label is needed. Short documents vary by chance: the word limit widens
by the sampling noise expected at their length, and characters are compared from a minimum length on.

Counts of words and repetitions reject documents of too few words or mostly repeated phrases.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrank.llm.batches import keep_rows, map_slices, record, table, texts_of

# Words end at ASCII blanks only. str.split() would also cut at Unicode blanks and control characters.
ASCII_BLANKS = re.compile("[\x20\x09-\x0d]+")
OTHER_BLANKS = re.compile(r"[^\S\x20\x09-\x0d]")
SYMBOLS = b"#*$%&|<>"
# Character classes by byte: 0 blank, 1 lower case and non-ASCII, 2 upper case, 3 digit, 4 sentence mark, 5 symbol.
CLASS_BYTES = bytes(
    0 if b <= 32 else 3 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 1 if 97 <= b <= 122 or b >= 128
    else 4 if chr(b) in ".,;:!?'\"()-" else 5 for b in range(256))
N_CLASSES = 6


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeated_pct: int = 50  # of words that stand in a repeated three-word window
    common_words: int = 100  # per language
    class_min_chars: int = 200
    class_max_distance: float = 0.28
    word_max_distance: float = 0.36  # from word_full_words on; shorter texts may stray further, see word_limits
    word_full_words: int = 200


def words_of(text: str) -> list[str]:
    return [w for w in ASCII_BLANKS.split(text) if w] if OTHER_BLANKS.search(text) else text.split()


def class_counts(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "replace").translate(CLASS_BYTES), np.uint8)
    return np.bincount(data, minlength=N_CLASSES)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    part = lambda x: float(np.sum(x[x > 0] * np.log2(x[x > 0] / m[x > 0])))
    return math.sqrt(max(0.0, (part(p) + part(q)) / 2))


def word_limits(common: np.ndarray, rules: QualityRules) -> np.ndarray:
    """The greatest distance to the word histogram ``common`` allowed to a text of 0, 1, ... ``word_full_words`` words.

    Words drawn by chance from ``common`` itself lie further from it the fewer they are. The squared
    limit rises by as much as a bound of that noise: mean and four standard deviations of the squared
    distance, which one plain text in some ten thousand exceeds. For a few words the limit nears or
    passes 1, where the comparison says nothing.
    """
    share = np.minimum(common[common > 0] / common.sum(), 1 - 1e-12)
    log_factorial = np.cumsum(np.log(np.maximum(np.arange(rules.word_full_words + 1), 1)))
    noise = np.full(rules.word_full_words + 1, np.inf)
    for n in range(1, len(noise)):
        k = np.arange(n + 1)[:, None]  # times that a word is drawn
        ways = log_factorial[n] - log_factorial[k] - log_factorial[n - k]
        chance = np.exp(ways + k * np.log(share) + (n - k) * np.log1p(-share))
        own, mean = k / n, (k / n + share) / 2
        part = (own * np.log2(np.maximum(own, 1e-300) / mean) + share * np.log2(share / mean)) / 2
        expected = (chance * part).sum(0)
        noise[n] = expected.sum() + 4 * math.sqrt(max(0.0, ((chance * part**2).sum(0) - expected**2).sum()))
    return np.sqrt(rules.word_max_distance**2 + np.maximum(0, noise - noise[-1]))


def counts_of(text: str, words: list[str], numbers: np.ndarray, width: int) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(" \t\x0b\x0c\r"):
            seen.add(line)
    return sum(map(len, words)), sum(map(text.count, SYMBOLS.decode())), repeated, words_in_repeats(numbers, width)


def words_in_repeats(numbers: np.ndarray, width: int) -> int:
    """Words in three-word windows found twice or more; ``numbers`` (below ``width``) stand for the words."""
    if len(numbers) < 4:
        return 0
    pairs = numbers[:-2] * width + numbers[1:-1]
    if width >= 2**21:  # three such numbers would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * width + numbers[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found, inside = np.isin(windows, twice), np.zeros(len(numbers), bool)
    for shift in range(3):
        inside[shift:len(numbers) - 2 + shift] |= found
    return int(inside.sum())


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> list[tuple[np.ndarray, dict[str, int], np.ndarray]]:
    """Per language of ``docs`` (text, lang): class histogram, common word -> bin, word histogram.

    All documents and words count. The driver gets ``common_words`` + 1 + ``N_CLASSES`` rows per
    language. Rows without text or language are left out.
    """
    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            classes, words = defaultdict(lambda: np.zeros(N_CLASSES, int)), defaultdict(Counter)
            for text, lang in zip(texts_of(batch, 0), batch.column(1).to_pylist()):
                classes[lang] += class_counts(text)
                words[lang].update(words_of(text))
            rows = [(lang, f" {k}", int(n)) for lang, c in classes.items() for k, n in enumerate(c)]
            for lang, c in words.items():
                rows += [(lang, "", c.total()), *((lang, w, n) for w, n in c.items())]
            return record(dict(zip(("lang", "word", "n"), map(pa.array, zip(*rows), [pa.string(), pa.string(), pa.int64()]))))

        return step

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = map_slices(known, start, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    kind = F.when(F.col("word").startswith(" "), 0).otherwise(1).alias("kind")
    order = Window.partitionBy("lang", "kind").orderBy(F.col("word") != "", F.desc("n"), "word")  # "", the total, comes first
    ranked = counts.select("*", kind).withColumn("nth", F.row_number().over(order))
    rows = ranked.where(F.col("nth") <= rules.common_words + 1).orderBy("lang", "kind", "nth").collect()
    out = []
    for lang in dict.fromkeys(r["lang"] for r in rows):
        classes, own = np.zeros(N_CLASSES), [r for r in rows if r["lang"] == lang and r["kind"]]
        for r in rows:
            if r["lang"] == lang and not r["kind"]:
                classes[int(r["word"])] = r["n"]
        if len(own) > 1 and classes.sum():
            total, *common = own
            n = [r["n"] for r in common]
            out.append((classes, {r["word"]: i for i, r in enumerate(common)}, np.array([*n, total["n"] - sum(n)], float)))
    return out


SCORED = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
    "class_distance": pa.float64(), "word_distance": pa.float64(),
}


def judged(text: str, references, limits: list[np.ndarray], rules: QualityRules) -> tuple:
    """The values of ``SCORED`` for one text; ``limits`` has the ``word_limits`` of each reference."""
    words = words_of(text)
    known = {w: i for i, w in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    n, counts = len(words), counts_of(text, words, numbers, len(known))
    failed = n < rules.min_words or 100 * counts[3] > rules.max_repeated_pct * n
    by_class = by_word = None
    allowed = 1.0
    if references and len(text) >= rules.class_min_chars:
        own = class_counts(text)
        by_class = min(distance(own, classes) for classes, _, _ in references)
    if references and n:
        often, found = np.append(np.bincount(numbers), 0), []
        for (_, bins, common), limit in zip(references, limits):
            own = often[[known.get(w, -1) for w in bins] + [-1]].astype(float)
            own[-1] = n - own.sum()
            found.append((distance(own, common), limit[min(n, len(limit) - 1)]))
        by_word, allowed = min(found)
    strays = (by_class or 0) > rules.class_max_distance or (by_word or 0) > allowed
    return n, *counts, failed, bool(not failed and not strays), by_class, by_word


def quality_verdicts(docs: DataFrame, references, rules: QualityRules = QualityRules()) -> DataFrame:
    """Counts, distances to the nearest reference and the verdict for every row of ``docs`` (doc_id, text).

    A null text counts as empty: it has no words and is rejected. A distance is null where no reference
    exists, the class distance also below its minimum length and the word distance for a text without
    words; a null distance rejects nothing.
    """
    limits = [word_limits(common, rules) for _, _, common in references]

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [judged(text, references, limits, rules) for text in texts_of(batch, 1)]
            return record({"doc_id": batch.column(0)} | dict(zip(SCORED, map(pa.array, zip(*rows), SCORED.values()))))

        return step

    return map_slices(docs.select("doc_id", "text"), start, (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, class_distance double, word_distance double"))


def of_good_quality(docs: DataFrame, references, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    kept, limits = list(SCORED).index("kept"), [word_limits(common, rules) for _, _, common in references]
    return keep_rows(docs, lambda: lambda text: judged(text, references, limits, rules)[kept])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document, against references made from all documents."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    return quality_verdicts(docs, language_references(docs))
