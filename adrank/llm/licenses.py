"""Fuzzy search for short license notices.

A notice that occurs with at most k edits, cut into k + 1 pieces, has at least one piece left
unchanged (the pigeonhole principle). Exact searches for the pieces therefore find every place
worth a look, and only there does the regex library match the whole notice with bounded errors.
Texts are compared as lower-case words joined by single blanks, so that case, punctuation and
line breaks cost no edits.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from adrank.llm.batches import map_slices, table, texts_of

#: Phrases whose exact occurrence names a license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, which are looked for with errors like the phrases.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
LETTERS_PER_ERROR = 10  # a notice may have one edit for so many characters
FOUND = ("doc_id bigint, n_words bigint, spans array<struct<notice: string, label: string, first_word: bigint, "
         "n_words: int, edits: int>>")

# Every ASCII byte but digits and letters separates words; A-Z becomes a-z; other bytes stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class NoticeSearch:
    """Finds notices (text -> label) in texts, with up to one edit per ``letters_per_error`` characters."""

    def __init__(self, notices: dict[str, str], letters_per_error: int = LETTERS_PER_ERROR):
        self.notices, self.seeds = [], defaultdict(set)
        for number, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // letters_per_error
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice)}){{e<={errors}}}(?= )")
            self.notices.append((notice, label, errors, pattern))
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                self.seeds[notice[a:b]].add((number, a))

    def spans(self, words: str) -> list[tuple[str, str, int, int, int]]:
        """(notice, label, first word, words, edits) in ``words``: a text's words between single blanks."""
        near = defaultdict(set)
        for seed, uses in self.seeds.items():
            at = words.find(seed)
            while at >= 0:
                for number, offset in uses:
                    near[number].add(at - offset)
                at = words.find(seed, at + 1)
        found = []
        for number, starts in near.items():
            notice, label, errors, pattern = self.notices[number]
            done = -1
            counted = blanks = 0
            for start in sorted(starts):
                if start + len(notice) + errors < done:
                    continue
                match = pattern.search(words, max(start - errors - 1, done - 1, 0), start + len(notice) + errors + 1)
                while match:  # a window may hold one notice after the other
                    edits = sum(match.fuzzy_counts)
                    blanks += words.count(" ", counted, match.start())  # matches come in text order
                    counted = match.start()
                    found.append((notice, label, blanks - 1, match[0].count(" ") + 1, edits))
                    done = match.end()
                    match = pattern.search(words, done, start + len(notice) + errors + 1)
        return sorted(set(found), key=lambda s: (s[2], s[0]))


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None,
                    letters_per_error: int = LETTERS_PER_ERROR) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its number of words and the spans of all notices found.

    A word is a run of digits, ASCII letters and non-ASCII characters. Null and empty texts have no
    words and no spans. Repeated rows give repeated results.
    """
    wanted = notices or PHRASES | NOTICES

    def start():
        search = NoticeSearch(wanted, letters_per_error)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, spans = [], []
            for text in texts_of(batch, 1):
                words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
                counts.append(len(words))
                spans.append([dict(zip(("notice", "label", "first_word", "n_words", "edits"), s))
                              for s in search.spans(f" {b' '.join(words).decode()} ")])
            kind = pa.list_(pa.struct([("notice", pa.string()), ("label", pa.string()), ("first_word", pa.int64()),
                                       ("n_words", pa.int32()), ("edits", pa.int32())]))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, kind)],
                                              ["doc_id", "n_words", "spans"])

        return step

    return map_slices(docs.select("doc_id", "text"), start, FOUND)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of phrases found without an
    edit; ``labels`` adds notices with edits and further licenses; ``score`` is the share of
    characters that the closest notice kept (0 without any).
    """
    found = license_notices(table(spark, tables_dir, "documents", "doc_id", "text"))
    exact = f"filter(spans, s -> s.edits = 0 AND s.notice IN ({', '.join(repr(p) for p in PHRASES)}))"
    names = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    return found.selectExpr("*", f"{exact} AS base").selectExpr(
        "doc_id", "n_words", "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(transform(base, s -> s.first_word)) AS first_word",
        "array_max(transform(base, s -> s.first_word)) AS last_word",
        f"{names.format('base')} AS base_labels", f"{names.format('spans')} AS labels",
        "coalesce(array_max(transform(spans, s -> 1 - s.edits / length(s.notice))), 0D) AS score", "spans")
