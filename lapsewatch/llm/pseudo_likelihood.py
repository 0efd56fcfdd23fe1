"""Score documents by masked pseudo-likelihood.

Every word in turn is taken out and predicted from the words on both sides; a
document's score is the sum of the logarithms of these probabilities.  A small
network of numpy arrays predicts the word's class, and word counts over the
whole corpus share a class's probability among its words.

Classes hold words that occur next to similar words.  The most frequent words
are known to every task.  All others go into the network as one, "a rare word",
and their own counts, a table that grows with the corpus, are joined to the
documents that have them.  The network is trained by all tasks at once: each
starts from the same weights, learns from every word of its own documents, and
the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.textblocks import blocks, hasher, utf8, word_bounds
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: The most frequent words, which tasks know by rank.
KNOWN = 1 << 15
#: Classes come in groups: first the group is predicted, then the class in it.
GROUPS, MEMBERS = 16, 16
CLASSES = GROUPS * MEMBERS
#: Numbers that describe on which words a word follows, and as many for those that follow it.
CONTEXT = 8
#: Places in the window before and behind the missing word, and the width of the hidden layer.
WINDOW, HIDDEN = (-2, -1, 1, 2), 24
#: Times the corpus is gone through, positions in a step, the step's length, and what keeps the first steps from being too long.
ROUNDS, STEP, RATE, FIRM = 2, 8192, 0.15, np.float32(1e-5)


class Words(NamedTuple):
    """What tasks know of words.  The last rank stands for all rare words."""

    hashes: np.ndarray  # of the known words, ascending
    ranks: np.ndarray  # of these words
    classes: np.ndarray  # by rank
    within: np.ndarray  # by rank: the logarithm of a word's share of its class; for the rare words, minus that of the class's size

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of every word."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ranks[at], len(self.hashes))


class Network:
    """Class embeddings, weighted by place in the window, one hidden layer, and two softmax layers for group and member.

    Words run along the last axis of every array, where numpy is fastest.
    """

    SHAPES = {"inputs": (HIDDEN, CLASSES + 1), "places": (len(WINDOW), HIDDEN, 1), "shift": (HIDDEN, 1), "groups": (GROUPS, HIDDEN),
              "group_bias": (GROUPS, 1), "members": (GROUPS, MEMBERS, HIDDEN), "member_bias": (GROUPS, MEMBERS, 1)}  # the last input stands for no word

    def __init__(self, weights: np.ndarray):
        self.weights, self.moved, self.rooms, at = weights, FIRM, {}, 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, weights[at:at + size].reshape(shape))
            at += size

    @classmethod
    def start(cls, frequencies: np.ndarray) -> np.ndarray:
        """First weights: small random ones, and the frequencies of the classes as bias."""
        size = sum(int(np.prod(shape)) for shape in cls.SHAPES.values())
        network = cls(np.random.default_rng(1).normal(0, 0.1, size).astype(np.float32))
        network.places += 0.5
        by_group = frequencies.reshape(GROUPS, MEMBERS, 1)
        network.group_bias[:] = np.log(by_group.sum(1))
        network.member_bias[:] = np.log(by_group / by_group.sum(1, keepdims=True))
        return network.weights

    def _room(self, name: str, rows: int, n: int) -> np.ndarray:
        """An array to write to, whose memory is used again in the next step; fresh memory takes longer than most of the arithmetic."""
        if name not in self.rooms or len(self.rooms[name]) < rows * n:
            self.rooms[name] = np.empty(rows * n, np.float32)
        return self.rooms[name][:rows * n].reshape(rows, n)

    def predict(self, classes: np.ndarray, doc: np.ndarray, begin: int, end: int, learn: bool = False) -> np.ndarray:
        """The logarithm of the probability of each word's class from ``begin`` to ``end``.

        ``doc`` tells words of different texts apart, which are no neighbours.
        With ``learn``, ``slope`` gets the slope of the mean loss.
        """
        if learn:
            self.slope = Network(np.zeros_like(self.weights))
        reach, n = max(WINDOW), end - begin
        # Around the first and the last texts lie words of no text.
        around = np.arange(begin - reach, end + reach)
        inside = (around >= 0) & (around < len(classes))
        near, of = np.full(len(around), CLASSES), np.full(len(around), -1)
        near[inside], of[inside] = classes[around[inside]], doc[around[inside]]
        inputs, own = self.inputs.take(near, 1, self._room("inputs", HIDDEN, len(near)), "clip"), of[reach:reach + n]
        hidden, rows, apart = self._room("hidden", HIDDEN, n), self._room("rows", HIDDEN, n), []
        hidden[:] = self.shift
        for step, place in zip(WINDOW, self.places):
            np.multiply(inputs[:, reach + step:reach + step + n], place, out=rows)
            apart.append(np.flatnonzero(own != of[reach + step:reach + step + n]))
            rows[:, apart[-1]] = self.inputs[:, -1:] * place
            hidden += rows
        np.tanh(hidden, out=hidden)
        group, member = np.divmod(near[reach:reach + n], MEMBERS)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        ends = np.searchsorted(group[order], np.arange(GROUPS + 1)).tolist()
        hidden, group, member = hidden.take(order, 1, rows, "clip"), group[order], member[order]
        error = np.matmul(self.groups, hidden, out=self._room("groups", GROUPS, n))
        error += self.group_bias
        found = _softmax(error, group)
        if learn:
            error /= n
            back = np.matmul(self.groups.T, error, out=self._room("back", HIDDEN, n))
            self.slope.groups += error @ hidden.T
            self.slope.group_bias += error.sum(1, keepdims=True)
        for g, (a, b) in enumerate(zip(ends, ends[1:])):
            if a < b:
                error = np.matmul(self.members[g], hidden[:, a:b], out=self._room("members", MEMBERS, b - a))
                error += self.member_bias[g]
                found[a:b] += _softmax(error, member[a:b])
                if learn:
                    error /= n
                    back[:, a:b] += self.members[g].T @ error
                    self.slope.members[g] += error @ hidden[:, a:b].T
                    self.slope.member_bias[g] += error.sum(1, keepdims=True)
        as_read = np.empty_like(order)
        as_read[order] = np.arange(n)
        if learn:
            hidden *= hidden
            np.subtract(1, hidden, out=hidden)
            back *= hidden
            self._learn_inputs(near, inputs, back.take(as_read, 1, self._room("hidden", HIDDEN, n), "clip"), apart)
        return found[as_read]

    def _learn_inputs(self, near: np.ndarray, inputs: np.ndarray, back: np.ndarray, apart: list[np.ndarray]) -> None:
        """Hand the error of the hidden layer on to the words around each place."""
        reach, n = max(WINDOW), back.shape[1]
        self.slope.shift += back.sum(1, keepdims=True)
        change, part = self._room("change", HIDDEN, len(near)), self._room("back", HIDDEN, n)
        change[:] = 0
        none = np.zeros((HIDDEN, 1), np.float32)
        for k, (step, place) in enumerate(zip(WINDOW, self.places)):
            here = slice(reach + step, reach + step + n)
            edge = back[:, apart[k]]
            self.slope.places[k, :, 0] = np.einsum("ij,ij->i", back, inputs[:, here]) + np.einsum("ij,ij->i", edge, self.inputs[:, -1:] - inputs[:, here][:, apart[k]])
            np.multiply(back, place, out=part)
            part[:, apart[k]] = 0
            none += edge.sum(1, keepdims=True) * place
            change[:, here] += part
        for row, of in zip(self.slope.inputs, change):
            row[:] = np.bincount(near, of, CLASSES + 1)
        self.slope.inputs[:, -1:] = none

    def learn(self, classes: np.ndarray, doc: np.ndarray, begin: int, end: int) -> None:
        """Take a step down the slope, a shorter one for weights that have moved much."""
        self.predict(classes, doc, begin, end, learn=True)
        self.moved = self.moved + self.slope.weights ** 2
        self.weights -= RATE * self.slope.weights / np.sqrt(self.moved)


def _softmax(out: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The logarithm of the probability of the right answers; ``out`` becomes the error of all."""
    words = np.arange(out.shape[1])
    out -= out.max(0)
    found = out[right, words]
    np.exp(out, out=out)
    total = out.sum(0)
    out /= total
    out[right, words] -= 1
    return found - np.log(total)


def score_documents(docs: DataFrame) -> DataFrame:
    """How likely each text's words are in their places, by what the whole of ``docs`` teaches.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row: the number of ``tokens`` (words between white space, A-Z
    read as a-z), the sum of their conditional ``log_probability``, and its mean
    ``per_token``.  A text without words has 0, 0 and null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = rows.select("text").mapInArrow(_count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count")).checkpoint()
    known = known_words(counts)
    # Words are looked up once; what follows reads their ranks.
    ranked = rows.mapInArrow(lambda batches: _rank(batches, known), "row bigint, doc_id bigint, ranks binary, rare binary").checkpoint()
    words, frequencies = learn_classes(ranked, counts, known)
    return score_with(ranked, counts, words, train(ranked, words, frequencies))


def known_words(counts: DataFrame) -> Words:
    """The most frequent words, as yet without classes."""
    hashes = np.array([r[0] for r in counts.orderBy(F.desc("count"), "word").limit(KNOWN).select("word").collect()], np.int64)
    order = np.argsort(hashes)
    return Words(hashes[order], order, np.zeros(len(hashes) + 1, int), np.zeros(len(hashes) + 1))


def learn_classes(ranked: DataFrame, counts: DataFrame, words: Words) -> tuple[Words, np.ndarray]:
    """The known words with classes, and the frequency of each class."""
    n = len(words.hashes) + 1
    columns = [f"c{k}" for k in range(2 * CONTEXT)]
    found = (ranked.select("ranks").mapInArrow(lambda batches: _contexts(batches, n, columns), ", ".join(["rank int, size bigint", *(f"{c} bigint" for c in columns)]))
             .groupBy("rank").agg(*[F.sum(c).alias(c) for c in ["size", *columns]]).toPandas())
    if found.empty:
        return words, np.full(CLASSES, 1 / CLASSES)
    contexts, sizes = np.zeros((n, len(columns))), np.zeros(n, np.int64)
    contexts[found["rank"]], sizes[found["rank"]] = found[columns], found["size"]
    classes = divide(contexts / np.maximum(sizes, 1)[:, None], sizes)
    totals = np.bincount(classes, sizes, CLASSES)
    within = np.log(np.maximum(sizes, 1) / np.maximum(totals, 1)[classes])
    within[-1] = -np.log(max(totals[classes[-1]], 1))
    return words._replace(classes=classes, within=within), (totals + 1e-3 * sizes.sum() / CLASSES) / (1.001 * sizes.sum())


def divide(contexts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Classes of words with similar contexts and, as far as single words allow, equal size.

    The words are halved along the direction in which their contexts differ
    most, then each half again.
    """
    classes = np.zeros(len(sizes), int)
    parts = CLASSES
    while parts > 1:
        for c in np.unique(classes):
            at = np.flatnonzero(classes == c)
            apart = contexts[at] - np.average(contexts[at], axis=0, weights=sizes[at] + 1e-9)
            axis = np.linalg.eigh((apart * (sizes[at] + 1e-9)[:, None]).T @ apart)[1][:, -1]
            order = at[np.argsort(apart @ axis, kind="stable")]
            before = np.cumsum(sizes[order]) - sizes[order] / 2
            classes[order[before > sizes[at].sum() / 2]] += parts // 2
        parts //= 2
    return classes


def train(ranked: DataFrame, words: Words, frequencies: np.ndarray) -> np.ndarray:
    """The weights of the network after it has gone through all texts."""
    weights = Network.start(frequencies)
    for _ in range(ROUNDS if len(words.hashes) else 0):
        learned = ranked.select("ranks").mapInArrow(lambda batches, w=weights: _train(batches, words.classes, w), "place int, weight double, tokens double")
        means = learned.groupBy("place").agg((F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).alias("weight")).toPandas()
        weights = np.zeros_like(weights)
        weights[means["place"]] = means["weight"]
    return weights


def score_with(ranked: DataFrame, counts: DataFrame, words: Words, weights: np.ndarray) -> DataFrame:
    """The score of every row by a trained network.

    Each row sends its own sums and, for every rare word it has, a row that
    meets the word's count.
    """
    parts = ranked.mapInArrow(lambda batches: _score(batches, words, weights), "row bigint, doc_id bigint, tokens bigint, known double, word bigint, times bigint")
    return (parts.join(counts, "word", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("tokens"),
                 F.sum(F.col("known") + F.when(F.col("times") > 0, F.log("count")).otherwise(0.0)).alias("log_probability"))
            .select("doc_id", "tokens", "log_probability", F.when(F.col("tokens") > 0, F.col("log_probability") / F.col("tokens")).alias("per_token")))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of each text's first word."""
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    return hasher(data)(starts, ends).view(np.int64), first


def _packed(numbers: np.ndarray, first: np.ndarray) -> pa.Array:
    """The numbers of each row as bytes."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * numbers.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(numbers))])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and the row of each."""
    column = column.cast(pa.large_binary())
    size = np.dtype(kind).itemsize
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    numbers = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view(kind)
    return numbers, np.repeat(np.arange(len(column)), np.diff(offsets) // size)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        words, counts = np.unique(_words(batch.column("text"))[0], return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _rank(batches: Iterator[pa.RecordBatch], words: Words) -> Iterator[pa.RecordBatch]:
    """Each row's words by rank, and the hashes of the rare ones.  Rows get numbers, as ``doc_id`` may be missing or repeated."""
    row = TaskContext.get().partitionId() << 33
    for batch in blocks(batches, "text"):
        hashes, first = _words(batch.column("text"))
        ranks = words.look_up(hashes)
        rare = np.flatnonzero(ranks == len(words.hashes))
        yield pa.record_batch({"row": row + np.arange(batch.num_rows), "doc_id": batch.column("doc_id"), "ranks": _packed(ranks.astype(np.uint16), first),
                               "rare": _packed(hashes[rare], np.searchsorted(rare, first))})
        row += batch.num_rows


def _contexts(batches: Iterator[pa.RecordBatch], n: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """For each rank, how often it occurs, and the sums of signs that stand for the words before and behind it."""
    signs = np.random.default_rng(3).choice([-1.0, 1.0], (CONTEXT, n))
    sums = np.zeros((len(columns) + 1, n))
    for batch in blocks(batches, "ranks"):
        ranks, doc = _unpacked(batch.column("ranks"), np.uint16)
        together = np.flatnonzero(doc[:-1] == doc[1:])
        left, right = ranks[together].astype(np.int64), ranks[together + 1].astype(np.int64)
        sums[0] += np.bincount(ranks, minlength=n)
        for k in range(CONTEXT):
            sums[1 + k] += np.bincount(right, signs[k][left], n)
            sums[1 + CONTEXT + k] += np.bincount(left, signs[k][right], n)
    some = np.flatnonzero(sums[0])
    yield pa.record_batch({"rank": some.astype(np.int32), **{c: s[some].astype(np.int64) for c, s in zip(["size", *columns], sums)}})


def _train(batches: Iterator[pa.RecordBatch], classes: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    network, tokens = Network(weights.copy()), 0
    for batch in blocks(batches, "ranks"):
        ranks, doc = _unpacked(batch.column("ranks"), np.uint16)
        own = classes[ranks]
        for k in range(0, len(own), STEP):
            network.learn(own, doc, k, min(k + STEP, len(own)))
        tokens += len(own)
    if tokens:
        yield pa.record_batch({"place": np.arange(len(weights), dtype=np.int32), "weight": network.weights.astype(np.float64), "tokens": np.full(len(weights), float(tokens))})


def _score(batches: Iterator[pa.RecordBatch], words: Words, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    network = Network(weights)
    for batch in blocks(batches, "ranks"):
        ranks, doc = _unpacked(batch.column("ranks"), np.uint16)
        classes, found, n = words.classes[ranks], np.zeros(len(ranks)), batch.num_rows
        for k in range(0, len(ranks), STEP):
            end = min(k + STEP, len(ranks))
            found[k:end] = network.predict(classes, doc, k, end)
        found += words.within[ranks]
        # A row's own sums belong to no word; its number keeps them from meeting in one task.
        row = batch.column("row").to_numpy()
        yield pa.record_batch({"row": row, "doc_id": batch.column("doc_id"), "tokens": np.bincount(doc, minlength=n), "known": np.bincount(doc, found, n),
                               "word": row, "times": np.zeros(n, np.int64)})
        rare, of = _unpacked(batch.column("rare"), np.int64)
        yield pa.record_batch({"row": row[of], "doc_id": pa.nulls(len(of), pa.int64()), "tokens": np.zeros(len(of), np.int64), "known": np.zeros(len(of)),
                               "word": rare, "times": np.ones(len(of), np.int64)})
