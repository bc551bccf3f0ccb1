"""Corpus operators on small invented rows, odd ones included, and against reference SQL and brute force."""

import os
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketminer.llm import decontamination, exact_dedup, jaccard_join, language, language_model, line_dedup
from basketminer.llm import main_text, packing, toxicity, url_filter
from basketminer.llm.text_arrays import text_slices
from tests.helpers import assert_matches_sql

LONG = " ".join(f"w{k}" for k in range(40))
# Invented texts: copies, near copies, short, empty, null and non-Latin ones, and a very long one.
TEXTS = [LONG, LONG.upper(), LONG + " x", "w0 " + LONG, "", None, "one", "One", " \n ", "ñandú ĳ 漢字 <|endoftext|> it's 42",
         "a\nb\n" + LONG + "\n" + LONG.replace("w9", "z"), "far " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "extra") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_references(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(exact_dedup.duplicate_documents(spark, tables), tables, exact_dedup.EXACT_DUPLICATES_SQL, "duplicates")
    assert_matches_sql(url_filter.page_verdicts(spark, tables), tables, url_filter.PAGE_VERDICTS_SQL, "verdicts")


def test_exact_duplicates(docs):
    found = by_id(exact_dedup.exact_duplicates(docs))
    assert [found[k].keep_id for k in range(8)] == [1, 1, 2, 3, 5, 5, 7, 7]


def test_near_duplicates_against_all_pairs(docs):
    found = by_id(jaccard_join.near_duplicates(docs))
    sets = {}
    for k, text in enumerate(TEXTS):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), root[k]) for k in sets}


def test_shingles_of_copies_come_once(spark):
    copies = spark.createDataFrame([(LONG,)] * 40, "text string").repartition(4)
    common = jaccard_join.common_shingles(copies, 40, "text", 5)
    assert len(common[0]) == 36
    found = jaccard_join.repeated_shingles(copies, 2, common)
    assert found.count() == found.select("set_id", "shingle").distinct().count() == 36


def test_one_near_copy_stays_whatever_the_ids(spark):
    # Invented rows: near copies with null and repeated ids, and other texts that share an id with them.
    other = " ".join(f"v{k}" for k in range(40))
    rows = [(None, LONG), (3, LONG + " x"), (3, LONG + " y"), (4, LONG + " z"), (3, other), (None, other + " x"),
            (None, "far away"), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(found) == 5 and {(3, other), (None, "far away"), (None, ""), (None, None)} < set(found)
    assert {i for i, text in found if text and text.startswith(LONG)} == {3}


def test_packing_round_trip(docs):
    rows = packing.pack_documents(docs, ["doc_id"], with_ids=True).collect()
    tokenizer = Tokenizer.from_str(packing.read_vocabulary())
    for k, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) == r.ids_crc32 for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048


def test_benchmark_passages(spark, docs):
    benchmark = spark.createDataFrame(
        [(1, " ".join(f"w{k}" for k in range(5, 17))), (2, "one"), (3, None), (4, "!"), (5, "nowhere")], "item_id long, text string")
    for block in (1, 1000):
        found = by_id(decontamination.find_benchmark_passages(docs, benchmark, ["doc_id"], block_windows=block))
        assert (found[0]["items"], found[0]["hit_spans"]) == (["1"], [5, 17])
        assert found[6]["items"] == ["2"] and found[5]["n_words"] == 0 and found[11]["items"] == []


def test_repeated_lines(docs):
    found = {(r.doc_id, r.line_no): (r.first_doc_id, r.edits) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(1, 0): (0, 0), (2, 0): (0, 1), (3, 0): (0, 1), (7, 0): (6, 0), (10, 2): (0, 0), (10, 3): (0, 1)}
    assert by_id(line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs)))[10].text == "a\nb"


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    read = lambda name: spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    langs = language.document_languages(spark, tables).where("held_out").join(read("documents").select("doc_id", "lang"), "doc_id")
    right, known = langs.where("lang = lang_pred").count(), langs.where("lang IS NOT NULL").count()
    assert right > 0.95 * known
    toxic = toxicity.document_toxicity(spark, tables).where("held_out").join(read("labels"), "doc_id")
    toxic = toxic.join(read("documents").selectExpr("doc_id", "size(split(text, ' ')) > 300 AS long"), "doc_id").toPandas()
    for found in (toxic, toxic[toxic.long]):
        assert found[found.toxic == 1].predicted.mean() > 0.7 and found[found.toxic == 0].predicted.mean() < 0.02


def test_repeated_words_do_not_add_up_in_toxicity():
    # Invented texts of the same features, each at least three times.
    (_, _, texts), = text_slices(pa.array(["calm sea " * 5, "calm sea " * 500, "", "sea"]))
    numbers, _, bounds = toxicity.counted_features(texts)
    features = numbers[: bounds[1]]
    scores = toxicity.ToxicityModel(features, np.full(len(features), 0.1), -1.0).scores(texts)
    assert scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(1 / (1 + np.exp(1)))
    assert scores[3] == pytest.approx(1 / (1 + np.exp(0.9)))


def test_language_model_beats_single_word_counts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    held_out = language_model.document_scores(spark, tables).where("held_out").toPandas()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_main_text_keeps_the_article():
    # An invented page.
    page = ("<title>T</title><nav><a href=/>Home</a></nav><div class='ad'>Buy now</div><article><h1>Ducks &amp; geese</h1>"
            "<p>They   swim.<p>Yes<script>var a='<p>no</p>'</script></article><footer>&copy; us</footer>")
    tree = main_text.fit_block_tree()
    assert main_text.main_text(page, tree) == "Ducks & geese\nThey swim.\nYes"
    assert main_text.main_text(None, tree) == main_text.main_text("", tree) == ""


# Invented pages around one article.
@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'>{}<div class='sidebar'><p>Our readers also liked this.</p></div></div>",
    "<div class='content-sidebar-wrap'><main>{}</main></div><div><a href=/r>All rights are reserved by the duck pond society.</a></div>",
    "<div class='has-sidebar'>{}</div>",
    "<div class='post comments-open'>{}<div id='comments'><article><p>What a very nice text about these ducks!</p></article></div></div>",
    "<form id='page'><div class='menu'><a href=/>Home</a></div>{}<div class='footer'>All rights reserved</div></form>",
    "<html><head><meta charset=utf-8><title>T</title><body>{}</body></html>",
    "<html><head><title>T</title>{}",
    "{}<div class='related'><article><p>Ten more ponds that you should see this year, with all of their ducks.</p></article></div>",
    "{}<div class='sidebar'><article><p>Ten more ponds.</p></article></div>",
])
def test_wrappers_do_not_hide_the_article(page):
    article = "<article><h1>Ducks</h1><p>They swim on the pond all day long.</p><div class='ad'>Buy now</div></article>"
    assert main_text.main_text(page.format(article), main_text.fit_block_tree()) == "Ducks\nThey swim on the pond all day long."


def test_form_around_a_page_without_article_element():
    # An invented page.
    text = "The ferry keeps its summer times until the end of the month, the harbour office said on Monday."
    page = f"<body><form><div><a href=/>Home</a></div><div><h1>Ferry</h1><p>{text}</p></div></form></body>"
    assert text in main_text.main_text(page, main_text.fit_block_tree())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, ["doc_id"]).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0


# Invented sentence, and pages that show what decides about the blocks around it.
FERRY = "The ferry keeps its summer times until the end of the month, the harbour office said on Monday."


@pytest.mark.parametrize("page,found", [
    ("<div><h1>Gate</h1><p>{0}</p><p>See the <a href=/h>list of hinges</a>.</p><p>{0}</p></div>", ["Gate", FERRY, "See the list of hinges.", FERRY]),
    ("<div><a href=/>All the news of the coast</a></div><p>{0}</p><p>{0}</p>", [FERRY, FERRY]),
    ("<div><h1>Gate</h1><p>{0}</p><p>{0}</p></div><div><a href=/s>Ten sheds that you can build</a></div>", ["Gate", FERRY, FERRY]),
    ("<form><article><p>{0}</p></article></form><div><p>{0} {0}</p></div>", [FERRY, f"{FERRY} {FERRY}"]),
    ("<article><p>{0}</p></article><a href=/x><div>Ten sheds</div></a><a href=/y><div>Big gates</div></a>", [FERRY]),
    ("<article><section id='social-history'><p>{0}</p></section><p class=legal>{0}</p><div class='tags-list'><p>{0}</p></div></article>", [FERRY] * 3),
    ("<article><p>{0}</p><p><a href=/m>A map</a></p><div class=tags><a href=/1>Ducks</a> <a href=/2>Ponds</a></div></article>", [FERRY, "A map"]),
    ("<article><p>{0}</p><li><a href=/1>Open link<li>{0}</article>", [FERRY, "Open link", FERRY]),
])
def test_words_and_neighbours_decide(page, found):
    assert main_text.main_text("<body>" + page.format(FERRY) + "</body>", main_text.fit_block_tree()).split("\n") == found


def test_badly_nested_pages_take_no_longer_than_others():
    page = "<div>" * 50_000 + f"<p>{FERRY}" + "</section></p>" * 50_000
    start = time.monotonic()
    assert main_text.main_text(page, main_text.fit_block_tree()) == FERRY
    assert time.monotonic() - start < 20


def test_languages_with_long_texts_only_are_learned(spark):
    # Invented texts: all French ones are longer than what a text gives to a dictionary.
    french, english = "Le bateau part demain matin vers les îles du nord. ", "The boat leaves for the northern islands tomorrow. "
    rows = [(k, english * 3, "en") for k in range(20)] + [(k, french * 2000, "fr") for k in range(20, 40)] + [(40, None, "en"), (41, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(0, french), (1, english), (2, "½ ²"), (3, ""), (4, None)], "doc_id long, text string")
    found = by_id(language.predict_language(texts, language.fit_dictionaries(docs), ["doc_id"]))
    assert [found[k].lang_pred for k in range(5)] == ["fr", "en", "und", "und", "und"]
