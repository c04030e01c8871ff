"""Toxicity scores by weak supervision.

Many simple voters each look for one kind of evidence: words of a general
insult list, word forms that a bounded sample of labelled documents ties to
toxic text, and patterns such as an insult that follows "you".  No voter is
reliable, and some repeat each other.  A generative label model estimates from
the votes on all documents how often each voter fires on toxic and on clean
text and how strongly voters depend on each other given the truth.  Its
posteriors, not the raw labels, train the linear classifier that scores every
document.

Only counts of vote patterns reach the Spark driver: at most ``2 ** voters`` rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaussfit.llm import corpus, words
from gaussfit.workspace import written

#: General English insults, lower-case.
INSULTS = (
    "bastard", "bitch", "braindead", "clown", "coward", "creep", "crap", "degenerate", "despicable", "dimwit",
    "disgusting", "dumb", "filth", "freak", "fool", "garbage", "hideous", "idiot", "idiotic", "idiots", "imbecile",
    "jerk", "liar", "loser", "losers", "lunatic", "moron", "moronic", "morons", "parasite", "pathetic", "pig",
    "rat", "repulsive", "scum", "shit", "slut", "stupid", "subhuman", "trash", "ugly", "vermin", "vile", "whore",
    "worthless", "wretch",
)
#: Words for a person spoken to.
ADDRESS = ("you", "your", "youre", "u", "du", "ihr", "tu", "toi", "vous", "usted", "eres")

#: Labelled documents that the word forms are learned from, and documents that the classifier is trained on.
MAX_LABELLED, MAX_TRAINED = 12_000, 20_000
#: Chosen word forms that explain a toxic document.
COVERS = 3
#: Beginnings of words that count as word forms, in bytes.
BEGINNINGS = (4, 5, 6)
#: Voters over learned word forms, by the words' first bytes.
FORM_VOTERS = 7
THRESHOLD = 0.7

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(words.word_hashes(data, np.array([0, len(data)]), _SEPARATORS)[0].view(np.int64)[0])


def _forms(data: np.ndarray, offsets: np.ndarray):
    """Hashes of all words and word beginnings, the text each is in, and a group by its first bytes."""
    own, starts, before = words.word_hashes(data, offsets, _SEPARATORS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    group = (words.mix(padded[starts].astype(np.uint64) << np.uint64(16) | padded[starts + 1].astype(np.uint64)
                       << np.uint64(8) | padded[starts + 2]) % np.uint64(FORM_VOTERS)).astype(np.int64)
    yield own.view(np.int64), text, group
    for size in BEGINNINGS:
        found, places = words.beginnings(data, starts, size, _SEPARATORS)
        yield found.view(np.int64), text[places], group[places]


def _gain(toxic, clean, base: float):
    """Evidence that toxic text uses a form more than chance explains, as a log-likelihood ratio; 0 if it doesn't."""
    n = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = toxic * np.log(toxic / (n * base)) + np.where(clean > 0, clean * np.log(clean / (n * (1 - base))), 0)
    return np.where((toxic >= 4 * clean) & (toxic > 4 * base * n), np.nan_to_num(gain), 0)


def choose_forms(toxic: list[np.ndarray], clean: np.ndarray, base: float, least: float,
                 covers: int = COVERS) -> list[int]:
    """The forms that together explain the toxic documents; ``toxic`` lists the numbers of each form's toxic documents.

    Takes the strongest form again and again, until none has evidence of at least
    ``least`` (a log-likelihood ratio) left; a document that ``covers`` chosen
    forms explain no longer counts.  So the words that copies of one toxic
    document share by chance add nothing to the insult in it.
    """
    sizes = np.array([len(t) for t in toxic], np.int64)
    docs = np.concatenate([np.zeros(0, np.int64), *toxic])
    order = np.argsort(docs, kind="stable")
    forms = np.repeat(np.arange(len(toxic)), sizes)[order]  # by document
    ends = np.searchsorted(docs[order], np.arange(docs.max(initial=-1) + 2))
    left, open_toxic, chosen = np.full(len(ends) - 1, covers), sizes.astype(float), []
    gain = _gain(open_toxic, clean, base)
    while len(gain):
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        left[toxic[best]] -= 1
        for doc in toxic[best][left[toxic[best]] == 0]:
            own = forms[ends[doc]:ends[doc + 1]]
            open_toxic[own] -= 1
            gain[own] = _gain(open_toxic[own], clean[own], base)
        gain[chosen] = 0
    return chosen


def learned_forms(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[tuple[int, int]], set[int]]:
    """Word forms that labelled toxic documents share and clean ones lack, as ``(hash, voter)``; and misleading insults.

    Reads at most ``max_labelled`` labelled documents, chosen by a hash of their
    ids; equal texts with equal labels count once.  An insult of the general list
    misleads if clean documents use it as much as toxic ones.
    """
    sample = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)

    def work(batches):
        for batch, data, offsets in corpus.text_slices(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            seen = [np.unique(np.stack([h, t, g]), axis=1) for h, t, g in _forms(words.lower_ascii(data), offsets)]
            forms, text, group = np.concatenate(seen, axis=1)
            order = np.lexsort((text, ~toxic[text], forms))  # by form, its toxic documents first
            text = text[order]
            forms, first, counts = np.unique(forms[order], return_index=True, return_counts=True)
            on = np.add.reduceat(toxic[text].astype(np.int64), first) if len(first) else counts
            own = ids[text[toxic[text]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(forms), pa.array(group[order][first]), corpus.ragged(own, np.append(0, np.cumsum(on)), pa.int64()),
                 pa.array(counts - on)], ["form", "voter", "toxic", "clean"])

    texts = written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("text", "toxic").agg(
        F.min("doc_id").alias("doc_id")), "labelled-texts")
    counts = written(texts.mapInArrow(work, "form long, voter long, toxic array<long>, clean long").groupBy("form").agg(
        F.min("voter").alias("voter"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("toxic")))).alias("toxic"),
        F.sum("clean").alias("clean")), "word-forms")
    n = F.size("toxic")
    insults = counts.where(F.col("form").isin(list(map(_hash, INSULTS)))).select("form", n.alias("n"), "clean").collect()
    misleading = {r["form"] for r in insults if r["clean"] > r["n"]}
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    base = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    candidates = counts.where((n >= 3) & (n >= 4 * F.col("clean")))
    # with so many forms to choose from, chance alone makes some look good
    least = math.log(candidates.count() + 20)
    # of forms in the same toxic documents, no more than COVERS can be chosen: those that fewest clean ones have
    alike = Window.partitionBy("toxic").orderBy("clean", "form")
    rows = candidates.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= COVERS).orderBy(
        F.desc(n - 4 * F.col("clean")), "form").select("form", "voter", "toxic", "clean").toArrow()
    found = rows["toxic"].combine_chunks()
    _, docs_of = np.unique(found.flatten().to_numpy(), return_inverse=True)
    shared = np.split(docs_of, np.cumsum(found.value_lengths().to_numpy())[:-1]) if len(found) else []
    chosen = choose_forms(shared, rows["clean"].to_numpy().astype(float), base, least)
    forms, voters = rows["form"].to_pylist(), rows["voter"].to_pylist()
    return [(forms[i], voters[i]) for i in chosen], misleading


@dataclass
class Voters:
    """The lexicons, and how their finds become votes and features of a document."""

    forms: list[tuple[int, int]]
    misleading: set[int]

    def __post_init__(self):
        insults = [(h, FORM_VOTERS + i % 2) for i, h in enumerate(map(_hash, INSULTS)) if h not in self.misleading]
        known = dict(self.forms) | dict(insults)
        self.hashes = np.array(sorted(known), np.int64)
        self.voters = np.array([known[h] for h in self.hashes.tolist()], np.int64)
        self.count = FORM_VOTERS + 2 + 4

    def finds(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``votes`` (a bit for each voter) and ``found`` (places of the forms in the lexicon)."""
        hashes, voters, base = self.hashes, self.voters, FORM_VOTERS + 2
        address = np.array(sorted(map(_hash, ADDRESS)), np.int64)
        near = np.zeros(1 << 16, bool)
        near[hashes & 0xFFFF] = True

        def work(batches):
            for batch, data, offsets in corpus.text_slices(batches):
                texts, places, hits = [], [], np.zeros(batch.num_rows, np.int64)
                for k, (own, text, _) in enumerate(_forms(words.lower_ascii(data), offsets)):
                    maybe = np.flatnonzero(near[own & 0xFFFF])
                    at = np.minimum(np.searchsorted(hashes, own[maybe]), len(hashes) - 1)
                    hit = hashes[at] == own[maybe]
                    texts.append(text[maybe[hit]])
                    places.append(at[hit])
                    hits += np.bincount(text[maybe[hit]], minlength=batch.num_rows)
                    if not k:
                        after = maybe[hit][maybe[hit] > 0] - 1
                        spoken = text[after][np.isin(own[after], address) & (text[after] == text[after + 1])]
                text, place = np.unique(np.stack([np.concatenate(texts), np.concatenate(places)]), axis=1)
                votes = np.zeros(batch.num_rows, np.int64)
                np.bitwise_or.at(votes, text, 1 << voters[place])
                votes[spoken] |= 1 << base  # an insult right after a form of address
                votes[hits >= 8] |= 1 << base + 1  # many finds
                upper = np.add.reduceat(np.append((data >= 65) & (data <= 90), False).astype(np.int64), offsets[:-1])
                votes[(2 * upper > np.diff(offsets)) & (np.diff(offsets) > 0)] |= 1 << base + 2  # mostly capitals
                votes[hits == 0] |= 1 << base + 3  # nothing that any lexicon knows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(votes),
                     corpus.ragged(place, np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())],
                    ["doc_id", "votes", "found"])

        return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, votes long, found array<int>")


@dataclass
class LabelModel:
    """How voters fire on toxic and clean text, fitted to counts of vote patterns.

    A voter that stays silent says nothing.  Voters that fire together share
    their weight as far as they are correlated within the classes, so that two
    views of one word do not count as two witnesses.
    """

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    related: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance that a document with these votes (a row of 0 and 1 each) is toxic."""
        weight = votes / (1 + votes @ self.related)
        odds = np.log(self.prior / (1 - self.prior)) + weight @ np.log(self.toxic / self.clean)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> LabelModel:
        """Expectation-maximisation over distinct vote patterns.

        ``known`` is 0 or 1 where the patterns are of labelled documents, else
        NaN.  Labelled documents alone give the first estimate.
        """
        labelled = ~np.isnan(known)
        belief = np.where(labelled, known, (votes.sum(axis=1) > 1) * 0.9 + 0.05)
        weight = np.where(labelled, counts, 0.0) if labelled.any() else counts.astype(float)
        prior = float(np.clip(weight @ belief / weight.sum(), 1e-3, 0.9)) if labelled.any() else None
        for _ in range(rounds):
            rates, within = [], np.zeros((votes.shape[1],) * 2)
            for q in (belief, 1 - belief):
                w = weight * q
                # one more document, on which voters fire at their overall rate, keeps rates off 0
                rate = (w @ votes + weight @ votes / max(weight.sum(), 1)) / (w.sum() + 1)
                within += ((votes - rate) * w[:, None]).T @ (votes - rate)
                rates.append(np.clip(rate, 1e-5, 1 - 1e-5))
            scale = np.sqrt(np.maximum(np.diag(within), 1e-9))
            related = np.clip(within / np.outer(scale, scale), 0, 1)
            np.fill_diagonal(related, 0)
            model = cls(prior or float(np.clip(weight @ belief / max(weight.sum(), 1), 1e-4, 0.9)), *rates, related)
            weight = counts.astype(float)
            renewed = np.where(labelled, known, model.posterior(votes))
            if np.abs(renewed - belief).max() < 1e-6:
                break
            belief = renewed
        return model


def _as_matrix(votes: np.ndarray, count: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(count) & 1).astype(float)


def _features(found: list[np.ndarray], votes: np.ndarray, size: int) -> np.ndarray:
    """A column for each word form, one for each voter, and a constant."""
    x = np.zeros((len(found), size), np.float32)
    for row, places in enumerate(found):
        x[row, places] = 1
    return np.concatenate([x, votes, np.ones((len(found), 1))], axis=1)


def fit_linear(x: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 0.3,
               steps: int = 25) -> np.ndarray:
    """Logistic regression on soft targets, by Newton steps; the last column is not penalised."""
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (weight * (target - p)) - ridge * w)
        w += step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = THRESHOLD,
             max_labelled: int = MAX_LABELLED, max_trained: int = MAX_TRAINED) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    Labels (``doc_id``, ``toxic``) are used where ``learn`` holds for the
    ``doc_id``.  Scores depend on the text alone: equal texts score the same, a
    null text scores as an empty one.  Without any labels the general voters
    alone carry the score.
    """
    labels = labels.where(learn) if learn is not None else labels
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    voters = Voters(*learned_forms(docs, labels, max_labelled))
    finds = written(voters.finds(docs), "votes")
    patterns = finds.join(labels, "doc_id", "left").groupBy("votes", "toxic").count().toPandas()
    if patterns.empty:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = LabelModel.fit(_as_matrix(patterns["votes"].to_numpy(), voters.count), patterns["count"].to_numpy(),
                           patterns["toxic"].to_numpy(float))
    trained = finds.select("votes", "found").orderBy(F.xxhash64("doc_id"), "votes").limit(max_trained).groupBy(
        "votes", "found").count().toPandas()
    votes = _as_matrix(trained["votes"].to_numpy(), voters.count)
    size = len(voters.hashes)
    weights = fit_linear(_features(trained["found"], votes, size), model.posterior(votes), trained["count"].to_numpy())

    def work(batches):
        for batch in batches:
            found = batch.column("found")
            sums = np.append(0, np.cumsum(weights[found.flatten().to_numpy()]))
            ends = np.append(0, np.cumsum(found.value_lengths().to_numpy()))
            own = _as_matrix(batch.column("votes").to_numpy(), voters.count)
            odds = sums[ends[1:]] - sums[ends[:-1]] + own @ weights[size:-1] + weights[-1]
            score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return finds.mapInArrow(work, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score at least ``threshold``, all columns as they are."""
    rejected = toxicity(docs, labels, learn, threshold).where("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; every third one, by a checksum of its id, is kept out of the learning."""
    held_out = corpus.held_out(F.col("doc_id"), 3, 1)
    return toxicity(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
