"""Corpus jobs on whole tables, compared with plain loops over invented texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from basketminer.llm import decontamination, language_model, line_dedup, packing

VOCABULARY = ["sea", "Sea", "calm", "wind.", "x1", "ñu", "boat", "a", "-", "ebb"]


def invented_texts(seed):
    """Few words, so that lines, windows and words repeat; nulls, empty texts, copies and texts of rare words, too."""
    draw = random.Random(seed)
    line = lambda: " ".join(draw.choice(VOCABULARY) for _ in range(draw.choice([0, 1, 2, 7, 8, 9, 14])))
    lines = [line() for _ in range(25)]

    def changed(text):
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = draw.choice(VOCABULARY)
        return " ".join(parts)

    texts = ["\n".join(draw.choice([draw.choice(lines), changed(draw.choice(lines)), line()]) for _ in range(draw.randrange(1, 6)))
             for _ in range(60)]
    rare = [" ".join(f"r{draw.randrange(2500)}" for _ in range(2000)) for _ in range(2)]
    return [*texts, None, "", " \n ", texts[0], texts[1].upper(), "wind " * 5000, *rare]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = invented_texts(2)
    spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, line string").repartition(
        4).write.parquet(f"{folder}/documents.parquet")
    items = [(k, t) for k, t in enumerate(invented_texts(3)[:12] + [None, "-", "boat", texts[5]])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_contamination(spark, tables):
    folder, texts, items = tables
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in items:
        found = words(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(item)
    found = {r.doc_id: r for r in decontamination.document_contamination(spark, folder).collect()}
    for k, text in enumerate(texts):
        own, hit, by = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    by |= windows[tuple(own[at : at + size])]
        digest = hashlib.sha256(",".join(sorted(map(str, by))).encode()).hexdigest()
        assert (found[k].n_words, found[k].n_hit, found[k].n_items, found[k].items_sha256) == (len(own), len(hit), len(by), digest)


@pytest.mark.parametrize("counted", [200_000, 2, 0])
def test_language_model_counts(spark, tables, monkeypatch, counted):
    folder, texts, _ = tables
    monkeypatch.setattr(language_model, "COUNTED_WORDS", counted)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts]
    counts = Counter(w for k, own in enumerate(tokens) if zlib.crc32(str(k).encode()) % 10 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.document_scores(spark, folder).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own))
        assert r.score < 0


@pytest.mark.parametrize("least", [line_dedup.MIN_EDIT_WORDS, 3, 2])
def test_repeated_lines(spark, tables, least):
    folder, texts, _ = tables
    lines = [(d, n, lower(line).split()) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.split()]
    expected = {}
    for k, (d, n, own) in enumerate(lines):
        for e, m, other in lines[:k]:
            near = max(len(own), len(other)) >= least and line_dedup.one_edit_apart(own, other)
            if own == other or near:
                expected[d, n] = (e, m, int(own != other))
                break
    found = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.edits) for r in line_dedup.repeated_lines(
        spark.read.parquet(f"{folder}/documents.parquet"), min_edit_words=least).collect()}
    assert found == expected and len({edits for *_, edits in found.values()}) == 2


def test_packing_leaves_hardly_any_room(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = packing.document_sequences(spark, tables).select("sequence_id", "length").toPandas()
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / 2048 + 1


def test_exact_copies_of_odd_rows(spark):
    # Invented rows: repeated ones, copies with and without an id, and an id with two texts.
    rows = [(1, "A"), (2, "a"), (2, "a"), (None, "a"), (3, None), (3, ""), (2, "b"), (None, "c"), (None, "c"), (None, "C")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, (r.text or "").lower()) for r in corpus_pipeline.drop_exact_copies(spark, docs, "").collect()]
    assert sorted(found, key=str) == [(2, "a"), (2, "b"), (3, ""), (None, "c")]


def test_whole_pipeline(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    packed = corpus_pipeline.run(spark, tables)
    pieces = packed.toPandas()
    texts = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    kept = set(pieces.doc_id)
    assert 0.5 * len(texts) < len(kept) < len(texts)
    assert len({lower(texts[k]) for k in kept}) == len(kept)
    dirty = {r.doc_id for r in decontamination.document_contamination(spark, tables).where("contaminated").collect()}
    assert dirty and not dirty & kept
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    share = lambda toxic: sum(k in kept for k, t in labels.items() if t == toxic) / max(1, sum(t == toxic for t in labels.values()))
    assert share(1) < 0.3 < share(0)
