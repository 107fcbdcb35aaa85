"""Toxic documents, found behind leetspeak, spacing and repeated letters.

Disguised words are treated as the output of a noisy channel: each character could stand for
several letters, be a separator, or repeat the one before. The Viterbi path through that
lattice, under a letter model of the whole corpus, restores the word. Restored texts are then
scored by the words that labelled documents have shown to be toxic.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import prepare_workers
from welldeck.llm.words import BYTE_BASE, U64, Words, batch_words, release_memory, row_chunks, span_hashes, text_buffer
from welldeck.session import shared_dir

SAMPLE_DOCUMENTS = 10_000   # labelled documents a classifier is fitted on, at most (chosen by hash)
PREFIX_BYTES = 5            # beginnings of words count as terms too, for inflected forms
PRIOR_DOCUMENTS = 5.0       # average documents each term is taken to have been seen in beforehand
FOLDS = 5                   # one of these many parts of the documents is never learnt from

# Letters that a sign may stand for in a disguised word.
DISGUISE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIGNS = "".join(DISGUISE)
CACHED_LENGTH = 64          # longer words seldom come again
LETTERS = 28                # word border, a to z, any other letter
# Log weights of the channel's changes; a letter drawn out over three places or more is cheap to shorten.
CHANGED, SPACED, DRAWN_OUT, DOUBLED = -1.0, -0.1, -0.3, -8.0
_CODE = np.zeros(256, dtype=np.uint8)
_CODE[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CODE[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODE[0x80:] = 27

_S = re.escape(SIGNS)
# A word with signs among its letters, a letter three times in a row, or single letters set apart.
_DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[^\W_][ .*_-]){{2,}}[^\W_](?![^\W_])"
    rf"|(?<!\S)(?=[^\W\d_{_S}]*[{_S}])(?=[{_S}]*[^\W\d_])(?=(?:[^\W\d_]|[{_S}]){{3}})"
    rf"(?:[^\W\d_]++|[{_S}]++)++(?![^\W_{_S}])"
    rf"|(?<![^\W_])[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LETTERS ** 3, dtype=np.int64)
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for rows in row_chunks(offsets):
            code = np.concatenate([[0, 0], _CODE[data[offsets[rows.start]:offsets[rows.stop]]], [0]]).astype(np.int64)
            counts += np.bincount(code[:-2] * LETTERS ** 2 + code[1:-1] * LETTERS + code[2:], minlength=LETTERS ** 3)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["gram", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, [before, last, next], counted over all documents."""
    prepare_workers(docs.sparkSession)
    rows = docs.select("text").mapInArrow(_letter_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.full(LETTERS ** 3, 0.1)
    for r in rows.collect():  # at most LETTERS ** 3 rows
        counts[r["gram"]] += r["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    """Restores disguised words under a letter model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.decode = lru_cache(100_000)(self._decode)

    def _decode(self, word: str) -> str:
        """The likeliest original of a disguised word."""
        model = self.model
        spoken = len(word.rstrip("!"))   # what follows may be an exclamation mark or a letter
        best: dict = {(0, 0, ""): (0.0, None)}   # two letters before, sign read last: weight, (text before, letter)
        for at, sign in enumerate(word):
            drawn_out = any(word[i:i + 3] == 3 * sign for i in range(max(0, at - 2), at + 1))
            code = ord(sign) - 96 if "a" <= sign <= "z" else 27 if sign.isalpha() else 0
            ways = [(sign, code, 0.0)] if sign.isalpha() else [
                (letter, ord(letter) - 96, CHANGED) for letter in DISGUISE.get(sign, "")]
            step: dict = {}
            for (a, b, last), (weight, text) in best.items():
                new = [((b, c, sign), weight + model[a][b][c] + w, (text, letter)) for letter, c, w in ways]
                if sign == last:
                    new.append(((a, b, sign), weight + (DRAWN_OUT if drawn_out else DOUBLED), text))
                if not ways or at >= spoken:  # a separator
                    new.append(((a, b, last), weight + SPACED, text))
                for state, w, t in new:
                    if state not in step or w > step[state][0]:
                        step[state] = (w, t)
            best = step
        text = max(((w + model[a][b][0], t) for (a, b, _), (w, t) in best.items()), key=lambda x: x[0])[1]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def restore(self, text: str) -> str:
        """A lower-case text with its disguised words restored."""
        return _DISGUISED.sub(lambda m: (self.decode if len(m[0]) <= CACHED_LENGTH else self._decode)(m[0]), text)


def _suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows that could hold a disguised word: a sign beside a letter, a letter thrice, or letters set apart."""
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    letter = _CODE[data] > 0
    sign = np.isin(data, np.frombuffer(SIGNS.encode(), np.uint8))
    mark = np.zeros(len(data), dtype=bool)
    mark[:-1] = (sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:])
    mark[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    apart = letter[1:-1] & ~letter[:-2] & ~letter[2:]
    mark[1:-3] |= apart[:-2] & apart[2:]
    return np.unique(np.searchsorted(offsets, np.flatnonzero(mark), side="right") - 1)


def _restored_words(texts: pa.Array, restorer: Restorer) -> Iterator[Words]:
    """Words of the texts in lower case, with disguised ones restored, chunk by chunk."""
    for rows in row_chunks(text_buffer(texts)[1]):
        part = pc.utf8_lower(texts.slice(rows.start, rows.stop - rows.start))
        suspects = _suspects(*text_buffer(part))
        if len(suspects):
            new = part.to_pylist()
            for i in suspects.tolist():
                new[i] = restorer.restore(new[i])
            part = pa.array(new, pa.large_string())
        for words in batch_words(part, plain=True):
            words.rows = slice(rows.start + words.rows.start, rows.start + words.rows.stop)
            yield words


def _terms(words: Words) -> np.ndarray:
    """Two terms for each word: the word itself, then its beginning."""
    stems = span_hashes(words.data.astype(U64) + U64(1), words.starts,
                        np.minimum(words.ends, words.starts + PREFIX_BYTES), BYTE_BASE)
    return np.stack([words.hashes, stems ^ U64(0x5DEECE66D)], axis=1)


def _document_terms(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            for words in _restored_words(batch.column("text"), restorer):
                terms = _terms(words)
                each = [np.unique(terms[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                at = np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(each).view(np.int64)))
                part = batch.slice(words.rows.start, words.rows.stop - words.rows.start)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("half"), lists], ["toxic", "half", "terms"])
    return run


class Lexicon:
    """Share of toxic documents among those with a term, drawn towards the average for rare terms."""

    def __init__(self, terms: np.ndarray, toxic: np.ndarray, clean: np.ndarray, prior: float):
        share = (toxic + PRIOR_DOCUMENTS * prior) / (toxic + clean + PRIOR_DOCUMENTS)
        known = share > prior
        order = np.argsort(terms[known])
        self.terms, self.share, self.prior = terms[known][order], share[known][order], prior

    def strongest(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log odds of the two most toxic different shares in each document."""
        odds = np.full(len(terms), self.prior)
        if len(self.terms) and len(terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            odds = np.where(self.terms[at] == terms, self.share[at], self.prior)
        out = np.full((len(bounds) - 1, 2), self.prior)
        hot = np.flatnonzero(odds > self.prior)
        doc = np.searchsorted(bounds, hot, side="right") - 1
        np.maximum.at(out[:, 0], doc, odds[hot])
        second = odds[hot] < out[doc, 0]
        np.maximum.at(out[:, 1], doc[second], odds[hot][second])
        return np.log(out / (1 - out))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with intercept and a light ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class ToxicityModel:
    """Letter model, lexicon and the weights that turn the strongest terms into a probability."""

    def __init__(self, letters: np.ndarray, lexicon: Lexicon, weights: np.ndarray):
        self.letters, self.lexicon, self.weights = letters, lexicon, weights

    def score(self, texts: pa.Array, restorer: Restorer) -> np.ndarray:
        scores = np.zeros(len(texts))
        for words in _restored_words(texts, restorer):
            x = self.lexicon.strongest(_terms(words).ravel(), 2 * words.bounds)
            scores[words.rows] = 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))
        return scores


def held_out(doc_id: Column) -> Column:
    """Is the document in the part that is never learnt from?"""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``toxic`` in ``labels`` (doc_id, toxic) for texts in ``docs`` (doc_id, text).

    Held-out documents and rows without an id, text or label are not learnt from, and equal
    texts count once. Of the rest at most ``SAMPLE_DOCUMENTS`` are used, the letter model
    being counted over all documents. Term shares are learnt on one half of the sample and
    weighed on the other, both ways round, so that the weights see unseen documents.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    letters = letter_model(docs)
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (usable.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_DOCUMENTS).checkpoint())
    sample = (docs.select("doc_id", "text").where("text IS NOT NULL")
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
              .groupBy(F.xxhash64("text").alias("half")).agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
              .select("text", "toxic", (F.pmod("half", F.lit(2)) == 0).alias("half")))
    terms = sample.mapInArrow(_document_terms(letters), "toxic int, half boolean, terms array<long>").checkpoint()
    sizes = {(r["half"], r["toxic"]): r["count"] for r in terms.groupBy("half", "toxic").count().collect()}
    cell = lambda half, toxic: F.count_if((F.col("half") == half) & (F.col("toxic") == toxic))
    seen = (terms.select("half", "toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(*[cell(h, t).alias(f"n{int(h)}{t}") for h in (False, True) for t in (0, 1)])
            .where("n01 + n11 > 0").toPandas())
    n = {k: seen[k].to_numpy(dtype=np.float64) for k in ("n00", "n01", "n10", "n11")}
    term = seen["term"].to_numpy(dtype=np.int64).view(U64)
    share = lambda halves: (sum(sizes.get((h, 1), 0) for h in halves) + 0.5) / (
        sum(sizes.get((h, t), 0) for h in halves for t in (0, 1)) + 5.0)
    learnt = {h: Lexicon(term, n[f"n{int(h)}1"], n[f"n{int(h)}0"], share([h])) for h in (False, True)}

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, half = batch.column("terms"), np.array(batch.column("half").to_pylist(), dtype=bool)
            flat = lists.flatten().to_numpy().view(U64)
            at = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
            x = np.where(half[:, None], learnt[False].strongest(flat, at), learnt[True].strongest(flat, at))
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("toxic")], ["a", "b", "toxic"])

    seen_by = terms.mapInArrow(strongest, "a double, b double, toxic int").toPandas()
    marks = seen_by["toxic"].to_numpy(dtype=np.float64)
    # Without examples of both kinds, a document scores what its strongest term says.
    weights = (_fit_logistic(seen_by[["a", "b"]].to_numpy(), marks) if 0 < marks.sum() < len(marks)
               else np.array([0.0, 1.0, 0.0]))
    return ToxicityModel(letters, Lexicon(term, n["n01"] + n["n11"], n["n00"] + n["n10"], share([False, True])), weights)


def toxicity_score(model: ToxicityModel):
    """Column function from a text to its probability of being toxic; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(model.letters)
        for text in texts:
            yield pa.array(model.score(text, restorer))
            release_memory()
    return score


def scored_corpus(spark, source_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus, as its labels mark it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    score = toxicity_score(fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
