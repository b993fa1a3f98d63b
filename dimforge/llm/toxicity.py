"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.tables import read_table

#: Labelled documents that the lexicon and the classifier are fitted on, at most.
TRAINING_DOCS = 20_000
#: A term must stand in so many toxic documents of the training rows, and in so few others.
MIN_TOXIC_DOCS = 4
MIN_PRECISION = 0.9
#: Lengths of word beginnings that may be terms.
STEM_CHARS = (3, 4, 5, 6, 7, 8)
#: Shorter terms are matched without errors.
MIN_FUZZY_CHARS = 5
#: Characters on either side of a hit that its context score reads.
WINDOW_CHARS = 40

#: Words without the punctuation round them.
WORDS = re.compile(r"\w+(?:['’]\w+)*")
QUOTES = "\"'“”„«»‘’"
#: Words that report what others said, and words that address a person.
REPORTING = frozenset("said says called calls wrote word quote quoted term insult insults dit sagte dijo".split())
ADDRESSING = frozenset("you your you're youre u are tu te du dich dir vous usted eres es bist".split())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of the ids, by checksum; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


class Lexicon:
    """Terms and stems as one automaton: Levenshtein automata of at most one error, run along the lexicon's trie.

    ``table[state, class of character]`` gives the next state; 0 is the dead state and 1 the start.
    ``whole`` says for a state what a word that ends there is, and ``stem`` what any word that reaches it is:
    0 nothing, 1 a term with an error, 2 an exact term.
    """

    def __init__(self, terms: list[tuple[str, bool]]):
        letters = sorted({c for term, _ in terms for c in term})
        # The last class stands for all characters beyond the lexicon's letters.
        self.classes = np.zeros(max(map(ord, letters), default=0) + 2, np.int16)
        for i, c in enumerate(letters, 1):
            self.classes[ord(c)] = i
        children: list[dict[int, int]] = [{}]
        ends: list[tuple[bool, bool, bool]] = [(False, False, False)]
        for term, is_stem in terms:
            node = 0
            for c in term:
                key = letters.index(c) + 1
                if key not in children[node]:
                    children[node][key] = len(children)
                    children.append({})
                    ends.append((False, False, False))
                node = children[node][key]
            was = ends[node]
            ends[node] = (was[0] or not is_stem, was[1] or is_stem, was[2] or (not is_stem and len(term) >= MIN_FUZZY_CHARS))

        def closed(places: set[tuple[int, int]]) -> frozenset:
            """With the places reached by leaving out a letter of the term."""
            return frozenset(places | {(child, 1) for node, errors in places if not errors for child in children[node].values()})

        def step(places: frozenset, key: int) -> frozenset:
            out = set()
            for node, errors in places:
                if key in children[node]:
                    out.add((children[node][key], errors))
                if not errors:
                    out.add((node, 1))
                    out.update((child, 1) for child in children[node].values())
            return closed(out)

        start = closed({(0, 0)})
        number, states, table = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for places in states:
            row = []
            for key in range(len(letters) + 1):
                after = step(places, key)
                if after not in number:
                    number[after] = len(states)
                    states.append(after)
                row.append(number[after])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.whole = np.array([max([0, *(2 if not e and ends[n][0] else int(bool(e) and ends[n][2]) for n, e in s)]) for s in states], np.int8)
        self.stem = np.array([2 * any(not e and ends[n][1] for n, e in s) for s in states], np.int8)

    def hits(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, kind) of the words of a lower-case ``text`` that match; all words advance together."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        letter = _LETTERS[codes]
        edge = np.diff(np.concatenate(([0], letter, [0])).astype(np.int8))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        classes = self.classes[np.minimum(codes, len(self.classes) - 1)]
        word, state, at, found = np.arange(len(start)), np.ones(len(start), np.int32), start.copy(), []
        while len(word):
            state = self.table[state, classes[at]]
            at = at + 1
            ended = at == end[word]
            kind = np.maximum(self.stem[state], np.where(ended, self.whole[state], 0))
            for i in np.flatnonzero(kind):
                found.append((int(start[word[i]]), int(end[word[i]]), int(kind[i])))
            on = (state != 0) & ~ended & (kind == 0)
            word, state, at = word[on], state[on], at[on]
        return sorted(found)


_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)], bool)


def features(lexicon: Lexicon, text: str | None) -> np.ndarray:
    """Counts of exact and misspelled terms, and how many are quoted or reported, or thrown at somebody."""
    text = (text or "").lower()
    exact = errors = quoted = thrown = 0
    for start, end, kind in lexicon.hits(text):
        before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
        near = set(WORDS.findall(before + " " + after))
        inside = any(q in before[-WINDOW_CHARS // 2:] for q in QUOTES) and any(q in after[:WINDOW_CHARS // 2] for q in QUOTES)
        exact += kind == 2
        errors += kind == 1
        quoted += inside or bool(near & REPORTING)
        thrown += bool(near & ADDRESSING) and not inside
    return np.array([1.0, exact > 0, np.log1p(exact), np.log1p(errors), np.log1p(quoted), np.log1p(thrown)])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method; the first column is the constant."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = _logistic(x @ w)
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


def _logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _beginnings(words: Column, chars: int) -> Column:
    return F.transform(F.filter(words, lambda w: F.length(w) > chars), lambda w: F.concat(w.substr(1, chars), F.lit("*")))


def learn_terms(training: DataFrame) -> list[tuple[str, bool]]:
    """Words and word beginnings (text, is a beginning) that set toxic documents apart in ``training`` (text, toxic).

    Equal texts count once.  The terms come from a bounded number of documents, so they are all taken.  Of terms in equally many documents the longest is taken, and none that only widens or narrows it.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), 0))
    terms = training.dropDuplicates(["text"]).select("toxic", F.explode(F.array_distinct(F.concat(words, *(_beginnings(words, n) for n in STEM_CHARS)))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("toxic_docs"), F.count("*").alias("docs"))
    best = counts.where((F.col("toxic_docs") >= MIN_TOXIC_DOCS) & (F.col("toxic_docs") >= MIN_PRECISION * F.col("docs"))) \
        .orderBy(F.desc("toxic_docs"), F.desc(F.length("term")), F.desc("term"))
    lexicon: list[tuple[str, bool]] = []
    for row in best.collect():
        term, is_stem = row["term"].rstrip("*"), row["term"].endswith("*")
        if not any(known.startswith(term) or (stem and term.startswith(known)) for known, stem in lexicon):
            lexicon.append((term, is_stem))
    return lexicon


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and weights from labelled documents that are not held out: ``max_docs`` of them, drawn by a hash."""
    drawn = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    training = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null").select("text", "toxic")
    lexicon = Lexicon(learn_terms(training))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(lexicon, t).tolist() for t in batch["text"]], "toxic": batch["toxic"]})

    rows = training.mapInPandas(measured, "x array<double>, toxic int").toPandas()
    if not rows["toxic"].any():
        return lexicon, np.array([-30.0, 0, 0, 0, 0, 0])
    return lexicon, fit_logistic(np.array(rows["x"].tolist()), rows["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``toxicity`` added: the chance, 0 to 1, that a document is labelled toxic.

    Only the text is judged.  Null and empty texts get the score of a text without hits, and so does every text
    if no label is toxic.  Repeated rows are scored alike; an input column named toxicity is replaced.
    """
    docs = docs.drop("toxicity")
    lexicon, weights = train(docs, labels, max_docs)
    schema = docs.select("*", F.lit(0.0).alias("toxicity")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(_logistic(features(lexicon, t.as_py()) @ weights)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a toxicity below one half."""
    return score_toxicity(docs, labels).where("toxicity < 0.5").drop("toxicity")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of each document; ``held_out`` marks those that training never saw."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
