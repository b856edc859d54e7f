"""License notices, quality, main text, archives, languages and toxicity on small made-up rows."""

from __future__ import annotations

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank.llm import languages, licenses, quality, toxicity, warc
from adrank.llm.batches import table
from adrank.llm.main_text import main_text
from adrank.session import fresh_path


def spans(text: str) -> list[tuple]:
    words = b" ".join(text.encode().translate(licenses.WORD_BYTES).split()).decode()
    return [s[1:] for s in licenses.NoticeSearch(licenses.PHRASES | licenses.NOTICES).spans(f" {words} ")]


def test_notices_with_and_without_edits():
    assert spans("Under the MIT\nLicense; or CC-BY 4.0, cc by") == [("mit", 2, 2, 0), ("cc-by", 5, 2, 0), ("cc-by", 9, 2, 0)]
    assert spans("the apache licence") == [("apache", 1, 2, 1)]
    assert spans("GNU Genral Public License") == [("gpl", 0, 4, 1)]
    assert spans("submit licenses, accby, nothing") == [] and spans("") == []


def test_many_notices_in_one_text_take_linear_time():
    import time

    def seconds(n: int) -> float:
        start = time.process_time()
        found = spans("filler words, mit license " * n)
        assert [f[1] for f in found] == list(range(2, 4 * n, 4))
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 20 * seconds(10_000) + 1


def test_notices_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "MIT License " * 3, 0), (2, "MIT License " * 3, 0)], "doc_id long, text string, spans int")
    assert [(r["n_words"], len(r["spans"])) for r in licenses.license_notices(docs).collect()] == [(0, 0), (6, 3), (6, 3)]


def test_repeated_windows_equal_brute_force():
    words = "a b c d a b c x y x y x y z".split()
    numbers = np.array([sorted(set(words)).index(w) for w in words])
    windows = [words[i:i + 3] for i in range(len(words) - 2)]
    wanted = len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})
    for width in (20, 2**21):  # the second takes the path for very many different words
        assert quality.words_in_repeats(numbers, width) == wanted
    assert quality.words_in_repeats(numbers[:3], 20) == 0


def test_quality_keeps_plain_text_and_drops_noise(spark):
    plain = "The cat sat on the mat and the dog ran to a tree by the river. It was late, and we went home. "
    texts = [" ".join(plain.split()[i % 22:] + plain.split()[:i % 22] + [f"word{chr(97 + j % 26)}{chr(97 + i % 26)}" for j in range(40)]) for i in range(30)]
    noise = " ".join(f"{w}%%% {i}###" for i, w in enumerate(texts[0].split()))
    docs = spark.createDataFrame([*((i, t, "en") for i, t in enumerate(texts)), (90, noise, None), (91, None, "en"), (92, "too short", "en")], "doc_id long, text string, lang string")
    references = quality.language_references(docs)
    kept = {r["doc_id"] for r in quality.quality_verdicts(docs, references).collect() if r["kept"]}
    assert kept == set(range(30)) == {r["doc_id"] for r in quality.of_good_quality(docs, references).collect()}
    assert quality.language_references(docs.limit(0)) == []
    assert quality.quality_verdicts(docs.limit(0), []).count() == 0


def test_common_words_are_counted_exactly_however_rows_are_sliced(spark):
    # One row to a partition: "steady" is the rarest word of each and the most common of all.
    rows = [(" ".join(["steady", *(f"w{part}x{i}" for i in range(150))] + [f"w{part}x{i}" for i in range(150)]), "en") for part in range(4)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "text string, lang string")
    (classes, bins, common), = quality.language_references(docs, quality.QualityRules(common_words=6))
    assert list(bins)[0] == "steady" and common.tolist() == [4, 2, 2, 2, 2, 2, 4 * 301 - 14]
    assert classes.sum() == sum(len(text) for text, _ in rows)


def test_quality_of_short_texts_on_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs = table(spark, tables, "documents", "doc_id", "text", "lang")
    held_out = table(spark, tables, "labels", "doc_id", "quality").where("doc_id % 2 = 1 AND quality IS NOT NULL")
    found = quality.quality_verdicts(docs.join(held_out, "doc_id", "left_semi"), quality.language_references(docs))
    short = found.where("n_words BETWEEN 50 AND 199 AND NOT base_failed").join(held_out, "doc_id").groupBy("quality")
    shares = {r["quality"]: (r["n"], r["share"]) for r in short.agg(F.count("*").alias("n"), F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[0][0] > 30 and shares[0][1] < 0.03
    assert shares[1][0] > 500 and shares[1][1] > 0.99


def test_word_limit_follows_the_noise_of_short_samples():
    common, rules = np.array([40.0, 30, 20, 10, 5, 300]), quality.QualityRules()
    limits, pick = quality.word_limits(common, rules), np.random.default_rng(5)
    assert limits[-1] == rules.word_max_distance and (np.diff(limits[1:]) <= 1e-9).all()
    bound = {n: np.array([quality.distance(x, common)**2 for x in pick.multinomial(n, common / common.sum(), 4000)]) for n in (50, 200)}
    wider = np.subtract(*(b.mean() + 4 * b.std() for b in bound.values()))
    assert limits[50]**2 - limits[200]**2 == pytest.approx(wider, rel=0.15)


def test_main_text_of_a_page():
    page = """<head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="ad-box">Buy it now</div>
      <article><h1>A  title</h1><p>The story is long, and it has many of the words that we know, with all that is in it.<p>Short &amp; sweet.
      <script>if (a < b) "</p>"</script></article><section id=comments><p>I like it, and it was the best of all the things that I have read in
      this year.</section><form>Name <input></form><footer>&copy; we</footer>"""
    assert main_text(page) == ("A title\nThe story is long, and it has many of the words that we know, with all that is in it.\nShort & sweet.")
    assert main_text("") == "" and main_text("a < b") == "a < b"
    assert main_text("<p>" * 20_000 + "deep" + "<div>" * 20_000) == "deep"


TEXT = "The story is long, and it has many of the words that we know, with all that is in it and around it."


@pytest.mark.parametrize("page,wanted", [
    (f"<form id=page><div class=menu>Home</div><article><p>{TEXT}</article><input></form>", TEXT),
    (f"<form id=page><div><p>{TEXT}</div></form>", TEXT),
    (f"<div class='no-sidebar'><p>{TEXT}</div>", TEXT),
    (f"<div class='page with-header'><article><p>{TEXT}</article></div>", TEXT),
    (f"<div id=search-main><main><p>{TEXT}</main></div>", TEXT),
    (f"<article><h1><a href=/1>Headline</a></h1><p>{TEXT}</article>", f"Headline\n{TEXT}"),
    (f"<article><p class=it's>Short.</p><p>{TEXT}</article>", f"Short.\n{TEXT}"),
    ("<form>Search <input></form><nav>Home</nav>", ""),
    # What is marked stays out when the page has an article elsewhere.
    (f"<article><p>{TEXT}</article><div class=sidebar><article>{TEXT}</article></div><form>{TEXT}</form>", TEXT),
    (f"<div class=comments><article>{TEXT}</article></div>", ""),
])
def test_wrapped_articles_are_found(page, wanted):
    assert main_text(page) == wanted


def test_block_rules_remove_what_no_markup_tells():
    menu = "<div><a href=/1>News</a> | <a href=/2>Sport</a> | <a href=/3>Weather</a></div>"
    page = f"<body>{menu}<div>Big sale!</div>{menu}<main><p>{TEXT}<p>Short one.</main>{menu}<div>Call us</div>{menu}"
    assert main_text(page) == f"{TEXT}\nShort one."


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ü", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "b\r\nc", "other " * 50_000), (5, "d", None), (6, "e", ""), (6, "e", "")]
    archives = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_path(spark, "warc"))
    found = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], None if r["payload"] is None else bytes(r["payload"]).decode())
             for r in warc.read_archives(archives).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "response", None, 11, "<p>same</p>"), (3, "revisit", 1, 11, None), (2, "response", None, 300_000, "other " * 50_000),
        (5, "response", None, 0, ""), (6, "revisit", 5, 0, None), (6, "revisit", 5, 0, None)], key=str)
    assert warc.read_archives(archives).where("intact = false").count() == 0


def test_reader_finds_damage():
    payload = b"hello" * 100
    data = warc.record_bytes(1, "u", payload, warc.payload_digest(payload), len(payload), None, "2025-01-01T00:00:00Z")
    assert [b.endswith(payload) for _, b in warc.records_of(io.BytesIO(warc.gzip_member(data) * 3))] == [True] * 3
    with pytest.raises(EOFError):
        list(warc.records_of(io.BytesIO(warc.gzip_member(data)[:-20])))


def test_languages_are_told_apart_and_mixed(spark):
    english, german = "the house and the garden with that other thing ", "das haus und der garten mit dem anderen ding "
    docs = spark.createDataFrame([(1, english * 9, "en"), (2, german * 9, "de"), (3, None, "en"), (4, "12 !?", None), (5, english * 9 + german * 3, None)],
                                 "doc_id long, text string, lang string")
    names, models = languages.trigram_models(docs)
    found = {r["doc_id"]: r for r in languages.identify_languages(docs, names, models).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "en"]
    assert found[1]["score"] > 0.99 and 0.6 < found[5]["score"] < 0.9 and found[3]["score"] == 0
    none = languages.identify_languages(docs, *languages.trigram_models(docs.limit(0)))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_toxicity_on_held_out_rows(spark):
    # Invented insults: two lexicons that never meet in a text, and neutral filler.
    pick = np.random.default_rng(1)
    bad = [[f"grumbo{c}" for c in "abcd"], [f"snorkt{c}" for c in "abcd"]]
    rows = []
    for i in range(600):
        words, toxic = [f"w{chr(97 + a)}{chr(97 + b)}" for a, b in pick.integers(0, 26, (60, 2))], i % 5 == 0
        if toxic:
            words[10:12] = pick.choice(bad[i // 5 % 2], 2)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == bool(t) for i, _, t in rows[400:]]
    assert np.mean(right) > 0.97 and 0 <= scores[None] < toxicity.THRESHOLD
    assert toxicity.without_toxic(docs, model).count() == sum(s < toxicity.THRESHOLD for s in scores.values())
    assert toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0)).weights == {}
