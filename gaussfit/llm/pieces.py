"""SentencePiece encoding with the N best segmentations, and decoding.

The possible pieces of a text form a lattice; a segmentation is a path through
it, and its score is the sum of its pieces' scores.  Forward Viterbi scores give
the best way from the start to every place, which is exactly what is still to be
gained by a path built backwards from the end.  An A* search with them as its
heuristic therefore completes paths in the order of their scores, the best first.

Two facts keep the lattice small.  Where no piece spans two neighbouring
characters, every path passes between them: texts fall apart into chunks, and
equal chunks are scored once.  And a chunk's second best path costs a known
loss, so the N best paths of a text leave the best one only in the N - 1 chunks
with the smallest losses; the search runs over those.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaussfit.llm import corpus, words

#: Segmentations returned for each text.
N_BEST = 4
MODEL = "piece_bpe_32k.model"
#: The mark that stands for a blank in pieces, and what stands for that very character in a text: a code no text has.
_MARK, _LITERAL_MARK = 0x2581, 0xDFFF
#: Longer chunks are scored one by one.
_LONG = 40
_SLICE_BYTES = 2 << 20
#: Chunks whose lattice a task keeps.
_SEEN = 20_000


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


@dataclass
class Pieces:
    """A vocabulary: texts, scores and kinds of its pieces.

    ``byte_ids`` are the 256 pieces for single bytes, which spell characters
    that no piece has; ``unknown`` stands for such a character if there are none.
    """

    texts: list[str]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray | None = None
    unknown: int = 0
    _seen: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Pieces:
        """Reads a ``.model`` file, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.

        Models made by merging store the order of merges, in whole numbers, instead
        of chances.  There the k-th piece gets the logarithm of its chance by Zipf's
        law, ``-log(k + 1)`` less that of the sum over all pieces.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        ids = range(model.get_piece_size())
        scores = np.array([model.get_score(i) for i in ids])
        usable = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                           for i in ids])
        if (scores[usable] == np.round(scores[usable])).all():
            ranks = np.argsort(np.argsort(-scores[usable], kind="stable")) + 1
            scores = np.full(len(scores), -np.inf)
            scores[usable] = -np.log(ranks + 1) - np.log(np.sum(1 / (np.arange(usable.sum()) + 2)))
        own = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        return cls([model.id_to_piece(i) for i in ids], scores, usable,
                   np.array([own[f"<0x{b:02X}>"] for b in range(256)]) if len(own) == 256 else None, model.unk_id())

    def __getstate__(self):
        return {"texts": self.texts, "scores": self.scores, "usable": self.usable, "byte_ids": self.byte_ids,
                "unknown": self.unknown, "_seen": {}}

    @property
    def unknown_score(self) -> float:
        """Of a character that has no piece: below that of any piece."""
        return float(self.scores[self.usable].min()) - 10

    @cached_property
    def ids(self) -> dict[str, int]:
        return {self.texts[i]: int(i) for i in np.flatnonzero(self.usable)}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids), default=1)

    @cached_property
    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of all pieces with their ids, which hash beginnings occur, and which neighbours pieces span."""
        hashes = np.array([_chunk_hash(_codes(t)) for t in self.ids], np.uint64)
        order = np.argsort(hashes)
        begins = np.zeros(1 << 20, bool)
        begins[hashes >> np.uint64(44)] = True
        spans = np.zeros(1 << 22, bool)
        for text in self.ids:
            own = _codes(text)
            spans[_pair(own[:-1], own[1:])] = True
        return hashes[order], np.array(list(self.ids.values()))[order], begins, spans

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The id of the piece with each hash, or -1."""
        known, ids, begins, _ = self.lookup
        found = np.full(len(hashes), -1)
        maybe = np.flatnonzero(begins[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        hit = known[at] == hashes[maybe]
        found[maybe[hit]] = ids[at[hit]]
        return found

    def arcs(self, text: str, end: int) -> list[tuple[int, int, float]]:
        """The pieces that end at ``end``: start, code and score.  Code ``-c - 1`` is a character ``c`` without piece."""
        found = []
        for start in range(max(0, end - self.longest), end):
            piece = self.ids.get(text[start:end])
            if piece is not None:
                found.append((start, piece, float(self.scores[piece])))
        if not found or found[-1][0] != end - 1:
            found.append((end - 1, -ord(text[end - 1]) - 1, self.unknown_score))
        return found

    def spell(self, codes: list[int]) -> list[int]:
        """Codes as piece ids; a character without piece as its bytes."""
        if min(codes, default=0) >= 0:
            return codes
        return [i for c in codes for i in ([c] if c >= 0 else self._bytes(-c - 1))]

    def _bytes(self, char: int) -> list[int]:
        if self.byte_ids is None:
            return [self.unknown]
        text = chr(_MARK if char == _LITERAL_MARK else char)
        return self.byte_ids[list(text.encode("utf-8", "surrogatepass"))].tolist()

    @cached_property
    def _decoded(self) -> tuple[np.ndarray, np.ndarray]:
        spelled = [self.texts[i].replace(chr(_MARK), " ").encode() if ok else b"" for i, ok in enumerate(self.usable)]
        if self.byte_ids is not None:
            for byte, i in enumerate(self.byte_ids):
                spelled[i] = bytes([byte])
        else:
            spelled[self.unknown] = " ⁇ ".encode()
        return np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts of lists of ids laid end to end: their UTF-8 bytes and the offsets of each."""
        data, starts = self._decoded
        sizes = starts[ids + 1] - starts[ids]
        ends = np.append(0, np.cumsum(sizes))
        out = data[np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], sizes)]
        bounds = ends[offsets]
        full = np.flatnonzero(np.diff(offsets))
        keep = np.ones(len(out), bool)
        keep[bounds[full]] = False  # the blank that encoding puts in front
        return out[keep], bounds - np.searchsorted(full, np.arange(len(offsets)))


_PLACES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 1 << 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return (mixed * np.uint64(0x165667B19E3779F9)) >> np.uint64(42)


def _chunk_hash(codes: np.ndarray) -> int:
    return int(((codes + 1).astype(np.uint64) * _PLACES[:len(codes)]).sum())


def _forward(pieces: Pieces, text: str) -> tuple[list[float], list[list[tuple[int, int, float]]]]:
    """Viterbi scores of every place of ``text``, and the arcs that end there; kept for the commonest short texts."""
    if text in pieces._seen:
        return pieces._seen[text]
    best, arcs = [0.0], [[]]
    for end in range(1, len(text) + 1):
        arcs.append(pieces.arcs(text, end))
        best.append(max(best[start] + score for start, _, score in arcs[-1]))
    if len(text) <= _LONG and len(pieces._seen) < _SEEN:
        pieces._seen[text] = best, arcs
    return best, arcs


def n_best(pieces: Pieces, chunks: list[str], n: int) -> list[tuple[float, list[list[int]]]]:
    """The ``n`` best segmentations of ``chunks``, whose borders no piece crosses: score, and codes of each chunk.

    Backward A* search: a partial path's priority is its own score plus the
    forward score of the place that it has reached, so complete paths come out
    best first.  Equal scores are ordered by the order in which they were found.
    Only the first ``n`` paths that reach a place go on, since the others there can
    complete no better ones; long runs of one character thus take linear time.
    """
    forward = [_forward(pieces, c) for c in chunks]
    before = np.append(0, np.cumsum([best[-1] for best, _ in forward])).tolist()
    if not chunks:
        return [(0.0, [])]
    last = len(chunks) - 1
    queue = [(-before[-1], 0, 0.0, last, len(chunks[last]), None)]
    found, made, reached = [], 0, Counter()
    while queue and len(found) < n:
        _, _, score, k, place, path = heapq.heappop(queue)
        while place == 0 and k > 0:
            k, place = k - 1, len(chunks[k - 1])
        if place == 0:
            codes: list[list[int]] = [[] for _ in chunks]
            while path is not None:
                own, code, path = path
                codes[own].append(code)
            found.append((score, codes))
            continue
        reached[k, place] += 1
        if reached[k, place] > n:
            continue
        best, arcs = forward[k]
        for start, code, gain in arcs[place]:
            made += 1
            heapq.heappush(queue, (-(score + gain + best[start] + before[k]), made, score + gain, k, start, (k, code, path)))
    return found


def _best_paths(pieces: Pieces, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """For many chunks at once: the best path's score and codes, and what the second best path loses.

    Forward Viterbi scores for all chunks together, place by place.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    count, longest = len(starts), int(lengths[0])
    first = np.full((longest + 1, count), -np.inf)
    second, via = first.copy(), np.zeros((longest + 1, count), np.int64)
    first[0] = 0
    upto = np.searchsorted(-lengths, -np.arange(longest + 2), "right")  # chunks with at least that many characters
    for start in range(longest):
        hashes = np.zeros(upto[start + 1], np.uint64)
        for size in range(1, min(pieces.longest, longest - start) + 1):
            end, n = start + size, upto[start + size]
            own = codes[starts[:n] + end - 1]
            hashes = hashes[:n] + (own + 1).astype(np.uint64) * _PLACES[size - 1]
            found = pieces.find(hashes)
            score = np.where(found >= 0, pieces.scores[found], pieces.unknown_score if size == 1 else -np.inf)
            at = np.flatnonzero(score > -np.inf)
            new, next_best = first[start, at] + score[at], second[start, at] + score[at]
            old, better = first[end, at], new > first[end, at]
            second[end, at] = np.maximum(np.maximum(second[end, at], next_best), np.minimum(old, new))
            first[end, at] = np.where(better, new, old)
            code = np.where(found[at] >= 0, found[at], -own[at] - 1)
            via[end, at] = np.where(better, code << 8 | size, via[end, at])
    steps, place, row = [], lengths.copy(), np.arange(count)
    while len(row):
        step = via[place[row], row]
        steps.append((row, step >> 8))
        place[row] -= step & 255
        row = row[place[row] > 0]
    rows, path = np.concatenate([r for r, _ in steps]), np.concatenate([c for _, c in steps])
    turned = np.lexsort((-np.arange(len(rows)), order[rows]))  # by chunk, first piece first
    total, loss = np.empty(count), np.empty(count)
    total[order] = first[lengths, np.arange(count)]
    loss[order] = first[lengths, np.arange(count)] - second[lengths, np.arange(count)]
    return total, loss, path[turned], np.bincount(order[rows], minlength=count)


class Encoder:
    """Encodes texts laid end to end."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n

    def __call__(self, data: np.ndarray, offsets: np.ndarray):
        """Yields for each text its best ids, its score, and the other segmentations as edits of the best."""
        pieces, n = self.pieces, self.n
        codes = _codes(data.tobytes().decode("utf-8", "replace"))
        codes = np.where(codes == _MARK, _LITERAL_MARK, np.where(codes == 32, _MARK, codes))
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        full = np.flatnonzero(np.diff(chars))
        codes = np.insert(codes, chars[full], _MARK)
        chars = chars + np.searchsorted(full, np.arange(len(chars)))
        if not len(codes):
            for _ in offsets[1:]:
                yield [], 0.0, []
            return
        cut = np.ones(len(codes), bool)
        cut[1:] = ~pieces.lookup[3][_pair(codes[:-1], codes[1:])]
        cut[chars[:-1][full]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(codes))
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        hashes = words.mix(np.add.reduceat((codes + 1).astype(np.uint64) * _PLACES[place & 0xFFFF], starts))
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)

        # each distinct chunk: score, loss of the second best path, codes of the best
        score, loss, sizes = np.zeros(len(one)), np.full(len(one), np.inf), np.zeros(len(one), np.int64)
        short, long = np.flatnonzero(lengths[one] <= _LONG), np.flatnonzero(lengths[one] > _LONG)
        paths = [np.zeros(0, np.int64)]
        if len(short):
            score[short], loss[short], path, sizes[short] = _best_paths(
                pieces, codes, starts[one[short]], lengths[one[short]])
            paths.append(path)
        for chunk in long.tolist():
            found = n_best(pieces, [self._text(codes, starts[one[chunk]], lengths[one[chunk]])], 2)
            score[chunk], sizes[chunk] = found[0][0], len(found[0][1][0])
            loss[chunk] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
            paths.append(np.array(found[0][1][0]))
        flat, begin = np.concatenate(paths), np.zeros(len(one), np.int64)
        held = np.concatenate([short, long])
        begin[held] = np.cumsum(sizes[held]) - sizes[held]
        flat, moved = self._spelled(flat)
        begin, sizes = moved[begin], moved[begin + sizes] - moved[begin]
        own = sizes[which]
        ends = np.append(0, np.cumsum(own))
        ids = flat[np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], own)]
        losses, scores = loss[which], np.append(0, np.cumsum(score[which]))
        borders = np.searchsorted(starts, chars)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            total = float(scores[b] - scores[a])
            yield ids[ends[a]:ends[b]], total, self._others(codes, starts, lengths, losses, ids, ends, a, b, total)

    def _spelled(self, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes as piece ids, and where each code (and the end) went."""
        odd = np.flatnonzero(path < 0)
        spelled = [self.pieces.spell([code]) for code in path[odd].tolist()]
        counts = np.ones(len(path), np.int64)
        counts[odd] = [len(s) for s in spelled]
        moved, ids = np.append(0, np.cumsum(counts)), np.repeat(path, counts)
        if spelled:
            ids[ids < 0] = np.concatenate(spelled)
        return ids, moved

    @staticmethod
    def _text(codes: np.ndarray, start: int, length: int) -> str:
        return codes[start:start + length].astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")

    def _others(self, codes, starts, lengths, losses, ids, ends, a, b, total):
        """The second to n-th best segmentation: score, and edits where it leaves the best."""
        if b == a or self.n < 2:
            return []
        near = losses[a:b]
        pick = np.argpartition(near, self.n - 2)[:self.n - 1] if len(near) > self.n - 1 else np.arange(len(near))
        pick = np.sort(pick[np.isfinite(near[pick])]) + a
        found = n_best(self.pieces, [self._text(codes, starts[i], lengths[i]) for i in pick], self.n)
        best = [ids[ends[i]:ends[i + 1]].tolist() for i in pick]
        others = []
        for score, path in found:
            edits = [(int(ends[i] - ends[a]), len(old), new)
                     for i, old, new in zip(pick, best, map(self.pieces.spell, path)) if new != old]
            if edits:
                others.append((total + score - found[0][0], edits))
        return others[:self.n - 1]


_EDITS = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct(
    [("at", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode(docs: DataFrame, pieces: Pieces, n: int = N_BEST) -> DataFrame:
    """The ``n`` best segmentations of every text.

    Returns ``doc_id``, ``n_pieces``, ``ids`` and ``score`` of the best one,
    ``others`` (the next ones in order: ``score`` and ``edits``, each of which
    replaces ``removed`` ids from ``at`` on by its ``ids``), and ``exact``: whether
    decoding ``ids`` gives the text back.  Null and empty texts have no pieces.
    """
    def work(batches):
        encoder = Encoder(pieces, n)
        for batch, data, offsets in corpus.text_slices(batches, limit=_SLICE_BYTES):
            ids, scores, others = zip(*encoder(data, offsets))
            others = [[{"score": s, "edits": [{"at": a, "removed": r, "ids": i} for a, r, i in e]} for s, e in o]
                      for o in others]
            bounds = np.append(0, np.cumsum([len(i) for i in ids]))
            flat = np.concatenate([np.asarray(i, np.int64) for i in ids])
            text, places = pieces.decode(flat, bounds)
            exact = [np.array_equal(text[a:b], data[c:d])
                     for a, b, c, d in zip(places[:-1], places[1:], offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), corpus.ragged(flat, bounds, pa.int32()),
                 pa.array(scores, pa.float64()), pa.array(others, _EDITS), pa.array(exact)],
                ["doc_id", "n_pieces", "ids", "score", "others", "exact"])

    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_pieces long, ids array<int>, score double, others array<struct<score: double, "
              "edits: array<struct<at: int, removed: int, ids: array<int>>>>>, exact boolean")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""
    def work(batches):
        for batch in batches:
            ids = batch.column("ids")
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = pieces.decode(ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                                          np.append(0, np.cumsum(sizes)))
            whole = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([whole[a:b].decode("utf-8", "replace")
                                                   for a, b in zip(offsets[:-1], offsets[1:])], pa.string())],
                ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, text string")


def documents_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The four best segmentations of all documents."""
    return encode(corpus.read(spark, folder, "documents"), Pieces.load())
