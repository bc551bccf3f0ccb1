"""A log-bilinear language model of the whole corpus, and every document's probability under it.

The model predicts a token's class from the class before it: each frequent word
is a class of its own, all other words share one class per word ending, and the
end of a document is a class too. The score of a class is the product of two
learned vectors plus a bias. Noise-contrastive estimation fits them in numpy, on
the counts of all neighbouring classes in the training documents, so every
training document counts and the driver only holds a table of fixed size. One
matrix product then gives the normalised log-probabilities of all classes. Within
its class a rare word has its share of the class's counts in the corpus. The most
common of these words are counted in each task and their counts sent to all tasks;
only for the others do the texts that hold them have to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.text_arrays import LOWER, SPACED, Texts, Words, span_hashes, spans, text_slices
from basketminer.llm.text_rows import fold, map_batches, wider_schema
from basketminer.runtime import materialize
from basketminer.sources.tables import read_table

FREQUENT_WORDS = 900
ENDING_CLASSES = 123
CLASSES = FREQUENT_WORDS + ENDING_CLASSES + 1
END = CLASSES - 1
SMOOTHING = 0.1
# Words beyond the frequent ones whose counts every task holds, 16 bytes each.
COUNTED_WORDS = 200_000
# Rare word occurrences whose documents are gathered in one task.
PART_WORDS = 1_500_000
# Texts whose sums are added up in one task.
GROUP_TEXTS = 20_000


@dataclass(frozen=True)
class Tokens:
    """The words of a slice of texts with their classes, and each text's hash."""

    words: Words
    classes: np.ndarray
    text_hash: np.ndarray


def read_tokens(texts: Texts, frequent: np.ndarray) -> Tokens:
    """``frequent`` holds the sorted hashes of the words that are classes of their own."""
    low = LOWER[texts.data]
    start, end = spans(texts, low, SPACED)
    found = Words(start, end, span_hashes(low, start, end), np.searchsorted(start, texts.offsets))
    last, before = low[end - 1].astype(np.int64), low[np.maximum(end - 2, start)].astype(np.int64)
    classes = FREQUENT_WORDS + (last * 31 + before) % ENDING_CLASSES
    if len(frequent):
        number = np.minimum(np.searchsorted(frequent, found.hash), len(frequent) - 1)
        own = frequent[number] == found.hash
        classes[own] = number[own]
    return Tokens(found, classes, span_hashes(low, texts.offsets[:-1], texts.offsets[1:]).view(np.int64))


def class_pairs(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Every token with the one before it, as context * CLASSES + class, and its text; an end begins and ends a text."""
    bounds = tokens.words.bounds
    at = bounds[1:] + np.arange(len(bounds) - 1)
    classes = np.insert(tokens.classes, bounds[1:], END)
    context = np.append(END, classes[:-1])
    text = np.repeat(np.arange(len(at)), np.diff(bounds) + 1)
    return context * CLASSES + classes, text


def find_words(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' places in a sorted table of hashes, and whether they are in it."""
    if not len(table):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return place, table[place] == words


def common_words(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent words and of the next most common ones, by counts wherever they are not rare in a slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                found, n = np.unique(read_tokens(texts, np.zeros(0, np.uint64)).words.hash, return_counts=True)
                often = n >= max(1, n.sum() // 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["word", "n"])

    counted = map_batches(docs.select(text_col), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS + COUNTED_WORDS).select("word").toArrow()
    found = top["word"].to_numpy().view(np.uint64)
    return np.sort(found[:FREQUENT_WORDS]), np.sort(found[FREQUENT_WORDS:])


def count_pairs(docs: DataFrame, frequent: np.ndarray, counted: np.ndarray, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each class follows each other one in all documents, as a matrix, and the count and class of each counted word."""
    endings = 128

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, own = np.zeros(CLASSES * CLASSES, np.int64), np.zeros(len(counted), np.int64)
        ending = np.zeros(len(counted), np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                tokens = read_tokens(texts, frequent)
                total += np.bincount(class_pairs(tokens)[0], minlength=len(total))
                place, found = find_words(counted, tokens.words.hash)
                own += np.bincount(place[found], minlength=len(own))
                ending[place[found]] = tokens.classes[found] - FREQUENT_WORDS
        words = np.flatnonzero(own)
        for a in range(0, len(words), 100_000):
            part = words[a : a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(len(total) + part * endings + ending[part]), pa.array(own[part])], ["pair", "n"])
        seen = np.flatnonzero(total)
        for a in range(0, len(seen), 100_000):
            part = seen[a : a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["pair", "n"])

    table = map_batches(docs.select(text_col), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = table["pair"].to_numpy(), table["n"].to_numpy()
    out, counts, classes = np.zeros(CLASSES * CLASSES), np.zeros(len(counted)), np.zeros(len(counted), np.int64)
    is_word = pair >= len(out)
    out[pair[~is_word]] = n[~is_word]
    word = pair[is_word] - len(out)
    counts[word // endings], classes[word // endings] = n[is_word], word % endings
    return out.reshape(CLASSES, CLASSES), counts, classes


def fit_log_bilinear(pairs: np.ndarray, size: int = 24, noise: int = 10, steps: int = 150, rate: float = 0.1) -> np.ndarray:
    """log10 P(class | class before), fitted by noise-contrastive estimation.

    Instead of drawing noise, each step weighs every class by how often ``noise``
    draws per token from the classes' overall shares would give it.
    """
    random = np.random.default_rng(0)
    share = (pairs.sum(0) + 1) / (pairs.sum() + len(pairs))
    data = (pairs / max(pairs.sum(), 1)).astype(np.float32)
    drawn = np.outer(data.sum(1), noise * share).astype(np.float32)
    offset = np.log(noise * share).astype(np.float32)
    weights = [random.normal(0, 0.1, (len(pairs), size)).astype(np.float32) for _ in range(2)]
    weights.append(np.log(share).astype(np.float32))
    mean = [np.zeros_like(w) for w in weights]
    square = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        context, target, bias = weights
        real = 1 / (1 + np.exp(-np.clip(context @ target.T + bias - offset, -30, 30)))
        slope = data * (1 - real) - drawn * real
        for k, g in enumerate((slope @ target, slope.T @ context, slope.sum(0))):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            weights[k] = weights[k] + rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (
                np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
    context, target, bias = weights
    scores = (context @ target.T + bias).astype(float)
    top = scores.max(1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)


def rare_word_sums(docs: DataFrame, frequent: np.ndarray, counted: np.ndarray, parts: int, groups: int, text_col: str, train_col: str) -> DataFrame:
    """What the corpus's counts of rare words, other than the ``counted`` ones, say of each text.

    Rows with a ``group`` hold arrays for some of its texts: ``keys`` (text
    hashes) and sums over some of their rare tokens, ``log_sums`` of
    log10(count + smoothing) and ``known``, those with a count. Rows with a
    ``class`` hold in ``distinct`` some of its distinct words. The words of a
    slice travel in blocks: each part of the word space gets its words, text by
    text, and equal texts of a slice go once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            for first, last, texts in text_slices(batch.column(0)):
                tokens = read_tokens(texts, frequent)
                keys, at, number = np.unique(tokens.text_hash, return_index=True, return_inverse=True)
                copies = np.bincount(number, train[first:last], len(keys)).astype(np.uint32)
                text = tokens.words.texts()
                row = np.full(len(texts), -1)
                row[at] = np.arange(len(keys))
                rare = (tokens.classes >= FREQUENT_WORDS) & (row[text] >= 0) & ~find_words(counted, tokens.words.hash)[1]
                # The word's class takes the place of the hash's lowest bits.
                word = (tokens.words.hash[rare] & ~np.uint64(127)) | (tokens.classes[rare] - FREQUENT_WORDS).astype(np.uint64)
                owner = row[text[rare]]
                part = ((word >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part * len(keys) + owner, kind="stable")
                part, owner, word = part[order], owner[order], word[order]
                edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
                rows = []
                for a, b in zip(edges[:-1], edges[1:]):
                    new = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                    own = owner[a:b][new]
                    rows.append((int(part[a]), keys[own].tobytes(), copies[own].tobytes(),
                                 np.diff(new, append=b - a).astype(np.uint32).tobytes(), word[a:b].tobytes()))
                kinds = [pa.int64(), *[pa.binary()] * 4]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["part", "keys", "copies", "runs", "words"])

    def count(rows: pa.Table) -> pa.Table:
        keys, copies, runs, word = (
            np.frombuffer(b"".join(rows[c].to_pylist()), kind)
            for c, kind in (("keys", np.int64), ("copies", np.uint32), ("runs", np.uint32), ("words", np.uint64)))
        run = np.repeat(np.arange(len(keys)), runs)
        found, number = np.unique(word, return_inverse=True)
        counts = np.bincount(number, copies[run], len(found))
        # A text that came from several slices has several equal runs; one is enough.
        texts, first = np.unique(keys, return_index=True)
        log_sum = np.bincount(run, np.log10(counts + SMOOTHING)[number], len(keys))[first]
        known = np.bincount(run, counts[number] > 0, len(keys))[first]
        kinds = np.bincount((found[counts > 0] & np.uint64(127)).astype(np.int64), minlength=ENDING_CLASSES)
        group = texts % groups
        order = np.argsort(group, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(order))
        rows = [(int(group[own[0]]), texts[own].tobytes(), log_sum[own].tobytes(), known[own].tobytes(), None, None)
                for own in (order[a:b] for a, b in zip(edges[:-1], edges[1:]))]
        rows += [(None, None, None, None, k, int(n)) for k, n in enumerate(kinds)]
        types = [pa.int64(), *[pa.binary()] * 3, pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        ["group", "keys", "log_sums", "known", "class", "distinct"])

    blocks = map_batches(docs.select(text_col, train_col),
        send, "part long, keys binary, copies binary, runs binary, words binary")
    return blocks.groupBy("part").applyInArrow(
        count, "group long, keys binary, log_sums binary, known binary, class long, distinct long")


def add_text_sums(sums: DataFrame) -> DataFrame:
    """``_key``, ``_log`` and ``_more``: the whole sums of every text, from its parts in ``rare_word_sums``."""

    def add(rows: pa.Table) -> pa.Table:
        keys, log, known = (np.frombuffer(b"".join(rows[c].to_pylist()), kind)
                            for c, kind in (("keys", np.int64), ("log_sums", float), ("known", float)))
        found, number = np.unique(keys, return_inverse=True)
        return pa.table({"_key": found, "_log": np.bincount(number, log), "_more": np.bincount(number, known).astype(np.int64)})

    return sums.where("group IS NOT NULL").groupBy("group").applyInArrow(add, "_key long, _log double, _more long")


def score_documents(docs: DataFrame, kept: list[str], train_col: str, text_col: str = "text") -> DataFrame:
    """The ``kept`` columns of every row with n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows whose ``train_col`` is true. Tokens are the
    words at white space after lower-casing A-Z, and one end; null is the empty
    text, which has only the end. base_score is the log10 probability under the
    smoothed counts of single tokens, score that under the model. Equal texts have
    equal scores, in repeated rows too.
    """
    learned = docs.where(train_col)
    frequent, counted = common_words(learned, text_col)
    pairs, word_counts, word_classes = count_pairs(learned, frequent, counted, text_col)
    table = fit_log_bilinear(pairs)
    counts = pairs.sum(0)
    total = counts.sum()
    rare = counts[FREQUENT_WORDS:END].sum() - word_counts.sum()
    parts, groups = (int(max(1, -(-n // most))) for n, most in ((rare, PART_WORDS), (counts[END], GROUP_TEXTS)))
    sums = materialize(rare_word_sums(docs, frequent, counted, parts, groups, text_col, train_col))
    kinds = np.bincount(word_classes[word_counts > 0], minlength=ENDING_CLASSES).astype(float)
    for row in sums.where("class IS NOT NULL").groupBy("class").agg(F.sum("distinct").alias("n")).collect():
        kinds[row["class"]] += row["n"]

    own = np.append(counts[:FREQUENT_WORDS], counts[END])  # classes of a single token
    base_rest = np.log10(total + SMOOTHING * (kinds.sum() + (own > 0).sum() + 1))
    base_part, known_part, score_part = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros(CLASSES)
    single = np.append(np.arange(FREQUENT_WORDS), END)
    base_part[single], known_part[single] = np.log10(own + SMOOTHING), own > 0
    score_part[FREQUENT_WORDS:END] = -np.log10(counts[FREQUENT_WORDS:END] + SMOOTHING * (kinds + 1))
    flat = (table + score_part).ravel()
    word_logs = np.log10(word_counts + SMOOTHING)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch.column(len(kept))):
                tokens = read_tokens(texts, frequent)
                pair, text = class_pairs(tokens)
                n, of = len(texts), pair % CLASSES
                size = np.bincount(text, minlength=n)
                place, found = find_words(counted, tokens.words.hash)
                place, owner = place[found], tokens.words.texts()[found]
                log = np.bincount(owner, word_logs[place], n)
                known = np.bincount(text, known_part[of], n) + np.bincount(owner, word_counts[place] > 0, n)
                columns = [pa.array(size), pa.array(known.astype(np.int64)),
                           pa.array(np.bincount(text, base_part[of], n) - size * base_rest + log),
                           pa.array(np.bincount(text, flat[pair], n) + log), pa.array(tokens.text_hash)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, last - first) for k in range(len(kept))), *columns], schema.names)

    schema = wider_schema(docs, kept, "n_tokens long, _known long, _base double, _score double, _key long")
    rows = map_batches(docs.select(*kept, F.col(text_col).alias("_text")), run, schema)
    texts = materialize(add_text_sums(sums))
    log = F.coalesce("_log", F.lit(0.0))
    return rows.join(texts, "_key", "left").select(
        *kept, "n_tokens", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).alias("train_tokens"), (F.col("_base") + log).alias("base_score"), (F.col("_score") + log).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; fold 0 of 10 is held out of training."""
    held_out = fold("doc_id", 10) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("train"), "text")
    return score_documents(docs, ["doc_id", "held_out"], "train")
