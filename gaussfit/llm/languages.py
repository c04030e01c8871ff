"""Languages of texts, as a mixture.

Each language has a model of short byte sequences.  A document is taken for a
mixture: each of its words comes from one language, and
expectation-maximisation estimates the shares.  How many languages a document
has is decided by its likelihood less a penalty for each language, so that a
quotation counts and a few borrowed words do not.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.llm import corpus, words

#: Documents of each language that its model is learned from, about; a hash of their ids chooses them.
MAX_LEARNED = 1500
#: Bytes in a sequence, and bits of the table that sequences are hashed into.
SEQUENCE, TABLE_BITS = 4, 16
#: What each further language costs in log-likelihood for a document of n words, by log(n).
PENALTY = 3.0
ROUNDS = 12

_LETTER = re.compile(r"[^\W\d_]")
_SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _sequences(batch: pa.RecordBatch):
    """All sequences of a batch's words: table places, word starts, words before each text, texts with letters."""
    texts = [t or "" for t in batch.column("text").to_pylist()]
    lower = [t.lower().encode("utf-8", "replace") for t in texts]
    offsets = np.cumsum([0, *(len(t) + 1 for t in lower)])
    data = np.frombuffer(b" ".join([*lower, b""]), np.uint8)
    blank = _SEPARATORS[data]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    # a word's sequences begin with the blank before it and end with the one behind it
    clean = np.concatenate([[32], np.where(blank, 32, data), np.full(SEQUENCE, 32)]).astype(np.uint64)
    mixed = np.zeros(len(data), np.uint64)
    for k in range(SEQUENCE):
        mixed = mixed << np.uint64(8) | clean[k:k + len(data)]
    places = (words.mix(mixed) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    places[blank] = -1
    return places, starts, np.searchsorted(starts, offsets), [bool(_LETTER.search(t)) for t in texts]


def language_models(docs: DataFrame, learn: Column | None = None,
                    max_learned: int = MAX_LEARNED) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-likelihood of each sequence (rows) in each language (columns).

    A language with more than ``max_learned`` documents is learned from a share
    of them that makes about that many, so no task has to rank a whole language.
    Only document counts are sent to the tasks, one for each language.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    known = (known.where(learn) if learn is not None else known).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(sizes), "lang").where(chance * F.col("documents") < max_learned)

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch, _, _ in corpus.text_slices(batches):
            places, _, before, _ = _sequences(batch)
            offsets = np.cumsum([0, *(len((t or "").lower().encode("utf-8", "replace")) + 1
                                      for t in batch.column("text").to_pylist())])
            for lang, a, b in zip(batch.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
                own = places[a:b]
                total[lang] = total.get(lang, 0) + np.bincount(own[own >= 0], minlength=1 << TABLE_BITS)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "place", "n"])

    counts = sample.select("lang", "text").mapInArrow(
        count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.full((1 << TABLE_BITS, len(languages)), 0.1)
    table[counts["place"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32) if languages else table


def _share(likely: np.ndarray, text: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, shares: np.ndarray,
           rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """EM rounds for the shares (a row for each text), and the texts' log-likelihoods with them."""
    for _ in range(rounds):
        joint = likely * shares[text]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, firsts) / sizes[:, None]
    return shares, np.add.reduceat(np.log((likely * shares[text]).sum(axis=1)), firsts)


def mixtures(scores: np.ndarray, firsts: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """The language shares of texts from their words' log-likelihoods (``words x languages``).

    ``firsts`` holds each text's first word.  Shares outside of the chosen
    languages are 0; the others sum to 1.
    """
    sizes = np.diff(firsts, append=len(scores))
    text = np.repeat(np.arange(len(firsts)), sizes)
    # no word weighs more than a clear decision
    likely = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -12)).astype(np.float64)
    full, _ = _share(likely, text, firsts, sizes, np.full((len(firsts), scores.shape[1]), 1 / scores.shape[1]), ROUNDS)
    order = np.argsort(-full, axis=1, kind="stable")
    best, best_value = np.zeros_like(full), np.full(len(firsts), -np.inf)
    for count in range(1, scores.shape[1] + 1):
        if (best_value >= -penalty * (count - 1) * np.log(sizes + 1)).all():
            break  # no log-likelihood is above 0, so more languages cannot make up for their penalty
        start = np.zeros_like(full)
        np.put_along_axis(start, order[:, :count], np.maximum(np.take_along_axis(full, order[:, :count], 1), 1e-3), 1)
        start /= start.sum(axis=1, keepdims=True)
        shares, value = _share(likely, text, firsts, sizes, start, 3 if count > 1 else 0)
        value = value - penalty * (count - 1) * np.log(sizes + 1)
        better = value > best_value
        best[better], best_value[better] = shares[better], value[better]
    return best


def languages_of(docs: DataFrame, models: tuple[list[str], np.ndarray], penalty: float = PENALTY) -> DataFrame:
    """The languages of every text and their shares.

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share),
    ``score`` (that share), ``languages`` and ``shares``, largest first.  A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    if no language is known.
    """
    names, table = models

    def work(batches):
        for batch, _, _ in corpus.text_slices(batches):
            places, starts, before, letters = _sequences(batch)
            sizes = np.diff(before)
            full = np.flatnonzero((sizes > 0) & np.array(letters)) if names else np.zeros(0, int)
            rows: list = [None] * batch.num_rows
            if len(full):
                inside = np.flatnonzero(places >= 0)
                own = np.add.reduceat(table[places[inside]], np.searchsorted(inside, starts))
                keep = np.zeros(batch.num_rows, bool)
                keep[full] = True
                own = own[np.repeat(keep, sizes)]
                shares = mixtures(own, np.cumsum(sizes[full]) - sizes[full], penalty)
                for row, share in zip(full.tolist(), shares):
                    order = np.argsort(-share, kind="stable")[:np.count_nonzero(share)]
                    rows[row] = ([names[i] for i in order], share[order].tolist())
            rows = [r or ([], []) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n[0] if n else "und" for n, _ in rows]),
                 pa.array([min(s[0], 1.0) if s else 0.0 for _, s in rows]),
                 pa.array([n for n, _ in rows], pa.list_(pa.string())),
                 pa.array([s for _, s in rows], pa.list_(pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages", "shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, lang_pred string, score double, languages array<string>, shares array<double>")


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; every third one, by a checksum of its id, is kept out of the learning."""
    docs = corpus.read(spark, folder, "documents")
    held_out = corpus.held_out(F.col("doc_id"), 3, 1)
    return languages_of(docs, language_models(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")
