"""Text operators against the tokenizers library and plain recounts, over rows made up here."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lurekit.llm import bpe, language, main_text, packing, quality_model, quality_rules, web_archive

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up texts: null, empty, repeated rows, special tokens, odd white space and a long word.
TEXTS = [None, "", " \n\t", "Hello, World's end!  It's 42½", "Hello, World's end!  It's 42½", "ΣΑΣ é é 中文 👍🏽 x\x1cy　z", "a<|endoftext|> b <|startoftext|>c", "x" * 3000, "word " * 3000, "A b c d e f\nA b c d e f\n\n#% <i>"]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_bpe_equals_the_library(spark, documents):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    for r in bpe.encode_and_decode(documents, "doc_id", "text", file).collect():
        ids = known.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == known.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(documents.limit(0), "doc_id", "text", file).count() == 0


def test_packing_keeps_every_token_once(spark, documents):
    known = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(s, n, zlib.crc32(ids[s : s + n].tobytes())) for s, n, _ in pieces] and sum(p[1] for p in pieces) == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert packing.pack_documents(documents.limit(0)).count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "a" + "\n" * 2_000_001 + "b", "a" + " \n\u3000" * 100_000, "\n" * 70_001 + "<|endoftext|> " + " " * 60_000 + "'s"])
def test_long_white_space_keeps_its_ids(text):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    assert packing.encode(packing.load_encoding(file), text) == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_fill_finds_the_closest_sum():
    assert sum(k * n for k, n in packing.fill({7: 3, 5: 1, 3: 2}, 13).items()) == 13
    assert packing.fill({8: 2}, 7) == {}


def test_main_text():
    page = "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div>{}<footer>&copy; me</footer></body>"
    assert main_text.main_text(page.format("<article><h1>A &amp; B</h1><p>one <b>two</b>\n three<div class='comments'><p>nice!</p></div></article>")) == "A & B one two three"
    long = "Some sentence of an article that goes on. " * 4
    assert main_text.main_text(page.format(f"<div><p>{long}</p><p>End.</p></div>")) == f"{long.strip()} End."
    menu = "".join(f"<li><a href='/{i}'>Menu {i}</a></li>" for i in range(6))
    teasers = "<article><h2><a href='/1'>Teaser</a></h2></article>"
    assert main_text.main_text(page.format(f"{teasers}<div><p>{long}</p><p><a href='/2'>A source</a></p></div><ul>{menu}</ul><p>Short.</p>")) == f"Teaser {long.strip()} A source Short."
    assert main_text.main_text(page.format(f"<article><p>Short.</p><ul>{menu}</ul></article>")) == "Short. " + " ".join(f"Menu {i}" for i in range(6))
    assert main_text.main_text("") == "" and main_text.main_text("<p>cut <a hre") == "cut"


def test_windows_alone_cut_untagged_furniture():
    """Made-up pages whose menus, adverts and footers carry no telling tag or class."""
    long = "Some sentence of an article that goes on. " * 3
    menu = "".join(f"<div><a href='/{i}'>Menu {i}</a></div>" for i in range(5)) + "<div>Log in</div><div>Help</div>"
    advert, footer = "<div>Cheap shoes, only today!</div>", "<div>All rights reserved by the owners</div>"
    body = f"<h1>Title</h1><p>{long}</p><div>A short aside</div><ul><li>salt</li><li>flour</li></ul><p>End.</p>"
    assert main_text.main_text(f"<body>{menu}{advert}<div>{body}</div>{footer}{menu}</body>") == f"Title {long.strip()} A short aside salt flour End."
    blocks = f"<div>{long}</div><div>Then</div><div>{long}</div>"
    assert main_text.main_text(f"<body>{menu}{blocks}{menu}</body>") == f"{long.strip()} Then {long.strip()}"
    for short in ("<p>Hi.</p>", "<div>Hi.</div>", "<div>One line</div><div>Two lines</div>"):
        assert main_text.main_text(f"<body>{short}</body>") == re.sub("<[^>]*>", " ", short.replace("</div><div>", " ")).strip()


def test_main_text_keeps_other_columns(spark):
    """Also one that is named like the result: the new text replaces it."""
    pages = spark.createDataFrame([(1, "<p>Hi</p>", "old", 2), (2, None, None, None)], "page_id long, html string, main_text string, `a.b` int")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "a.b", "main_text"] and sorted(map(tuple, found.collect())) == [(1, 2, "Hi"), (2, None, "")]


def test_archive_round_trip(spark, scratch):
    html = [None, "", "x" * 1000, "x" * 1000, "é" * 600, "x" * 999, "x" * 999, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/a", "00000000-0000-4000-8000-000000000000")
    rows = {r.metadata.page_id: r for r in web_archive.assemble(web_archive.read_records(spark, f"{scratch}/a", "00000000-0000-4000-8000-000000000000")).collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert rows[i].response.stated_digest == hashlib.sha1(raw).hexdigest() and rows[i].metadata.payload_length == len(raw)
        assert rows[i].response.payload == ("" if i == 2 else h or "")
        assert (rows[i].response.record_type, rows[i].metadata.refers_to_page) == (("revisit", 3) if i == 2 else ("response", None))


def test_rule_measures(spark, documents):
    for r in quality_rules.judge(quality_rules.measure(documents, "text"), quality_rules.fit_votes(quality_rules.measure(documents, "text"))).collect():
        text = TEXTS[r.doc_id] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_estimation_trusts_rules_that_others_confirm(spark):
    """Made-up measures: short texts are fine otherwise, repeats come with capitals."""
    names = [*quality_rules.MEASURES, "n_lines", "n_capitals"]
    clean, short, poor = (100, 500, 0, 0, 0, 5, 9), (8, 40, 0, 0, 0, 1, 1), (100, 500, 0, 0, 60, 5, 300)
    rows = spark.createDataFrame([clean] * 200 + [short] * 60 + [poor] * 60, ", ".join(f"{n} long" for n in names))
    odds = quality_rules.fit_votes(rows)
    assert odds["length"][-1] > odds["repeats"][-1] + 3 and abs(odds["repeats"][-1] - odds["capitals"][-1]) < 0.01
    found = {r.n_words * 1000 + r.n_repeat_words: r.clean_probability for r in quality_rules.judge(rows, odds).distinct().collect()}
    assert found[100_000] > 0.9 and found[8_000] > 0.5 and found[100_060] < 0.05


def test_models_on_held_out_rows(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    quality = quality_model.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (quality.predicted == quality.quality).mean() > 0.95 and quality.score.between(0, 1).all()
    languages = language.document_languages(spark, sf001).join(documents, "doc_id").where("held_out").toPandas()
    assert (languages.lang_pred == languages.lang).mean() > 0.97


def test_rare_languages_are_learned(spark):
    """Made-up languages, one of them with few texts."""
    rows = [(i, *(("ab ba abba " * 9, "x") if i % 2 else ("cd dc cddc " * 9, "y"))) for i in range(3000)] + [(i, "éü üé éüüé " * 9, "z") for i in range(3000, 3006)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    model = language.fit_language(known, "doc_id", "text", "lang", 60)
    assert model.languages == ["x", "y", "z"] and [model.predict(t)[0] for t in ("abba ab", "cddc cd", "éüüé éü")] == ["x", "y", "z"]
    idf = language.inverse_frequencies(known, "text")
    rare = next(language.ngrams("é"))[0]
    assert np.isclose(idf[rare], np.log(3007 / 7) + 1)


def test_models_without_labels_or_letters(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.fit_quality(documents, none, "doc_id", "text", "quality", [])
    assert {r.quality_score for r in quality_model.score_quality(documents, model, "text", []).collect()} != {None}
    again = quality_model.score_quality(quality_model.score_quality(documents, model, "text", []), model, "text", [])
    assert again.columns == [*documents.columns, "quality_score"] and again.count() == len(TEXTS)
    known = language.fit_language(documents.withColumn("lang", documents.text.substr(1, 0)), "doc_id", "text", "lang")
    assert {r.lang_pred for r in language.identify_language(documents.where("doc_id < 3"), known, "doc_id", "text").collect()} == {"und"}
