"""Find phrases whose words keep together more than chance would have them.

Phrases of two to four words are counted level by level.  At each level the
most frequent phrases of the level before and the most frequent words are
numbered by rank, which makes every pair of them a cell of a large table.  The
table is cut into tiles: where a tile gets many pairs, a dense array counts
them by direct address; all other pairs are sorted and counted as a list.  The
frequent phrases found are ranked anew for the next level.

A phrase can only be frequent if its parts are.  The parts found so far are
marked in a bitmap of fixed size, and phrases with a part that isn't marked are
left out before anything is shuffled.  With very many parts the bitmap leaves
out fewer; the results stay the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.ranking import first_of_each
from lapsewatch.llm.textblocks import blocks, hasher, mix, utf8, word_bounds
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Words in the longest phrases, and occurrences from which a phrase counts.
LONGEST, FREQUENT = 4, 30
#: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
COVERED = 80
#: Phrases returned for each language.
PHRASES = 2000
#: The language of documents without one.
UNKNOWN = "und"


class Counting(NamedTuple):
    """How phrases are counted; nothing here changes the results."""

    #: Ranked words and phrases at each level, and the side of a tile.
    ranked: int = 8192
    tile: int = 1024
    #: A tile with at least this share of its cells in pairs is counted by direct address.
    dense: float = 1 / 16
    #: Word occurrences that are counted together.
    together: int = 2_000_000
    #: The bitmap has two to this power of bits, 6 at least.
    bits: int = 26


_BREAKS, _GAPS = np.zeros(256, bool), np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS[list(b" \t")] = True
#: An odd number that tells the places of words in a phrase apart.
_STEP = np.uint64(0xD6E8FEB86659FD93)


def find_collocations(docs: DataFrame, phrases: int = PHRASES, how: Counting = Counting()) -> DataFrame:
    """The best phrases of each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A-Z are
    read as a-z.  Texts are cut into pieces at ``.,;:!?`` and line ends, and
    pieces into words at spaces and tabs; phrases lie within a piece.  A
    document without ``lang`` belongs to ``und``; one without text has no words.
    Repeated rows count as often as they occur.

    A phrase with ``a`` occurrences is cut in two where that scores lowest:
    ``l`` and ``r`` are the occurrences of both parts, and ``score`` is 2000000 a
    / (l + r), rounded down.  Phrases that mostly occur within a longer one are
    dropped.  Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.

    Words are told apart by 64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    # The row without a word holds the number of all words of its language.
    counted = (rows.mapInArrow(_count_words, "lang string, phrase string, gram binary, count bigint")
               .groupBy("lang", "phrase", "gram").agg(F.sum("count").alias("a")).filter((F.col("a") >= FREQUENT) | F.col("phrase").isNull()).checkpoint())
    totals = counted.filter("phrase is null").select("lang", F.col("a").alias("n"))
    words = counted.filter("phrase is not null").select("gram", "lang", "phrase", "a")
    levels = [words]
    ranked_words = _ranked(words, 1, how.ranked)
    ranked = ranked_words
    for n in range(2, LONGEST + 1):
        marked = _bitmap(levels[-1], n - 1, how.bits)
        found = (rows.mapInArrow(lambda batches, n=n, r=ranked, m=marked: _count_grams(batches, n, r, ranked_words, m, how), "gram binary, count bigint")
                 .groupBy("gram").agg(F.sum("count").alias("a")).filter(F.col("a") >= FREQUENT))
        before = levels[-1].select(F.col("gram").alias("_left"), "lang", F.col("phrase").alias("_before"))
        last = words.select(F.col("gram").alias("_right"), F.col("phrase").alias("_last"))
        levels.append(found.withColumn("_left", F.expr(f"substring(gram, 1, {8 * n - 8})")).withColumn("_right", F.expr(f"substring(gram, {8 * n - 7}, 8)"))
                      .join(before, "_left").join(last, "_right")
                      .select("gram", "lang", F.concat_ws(" ", "_before", "_last").alias("phrase"), "a").checkpoint())
        ranked = _ranked(levels[-1], n, how.ranked)
    best = first_of_each(score_phrases(levels), "lang", [F.desc("score"), F.desc("a"), "phrase"], phrases)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def score_phrases(levels: list[DataFrame]) -> DataFrame:
    """Phrases of two words and more with their weakest cut, without those that a longer phrase covers.

    ``levels[i]`` holds the phrases of ``i + 1`` words; ``gram`` has eight bytes for each.
    """
    some = levels[0]
    for level in levels[1:]:
        some = some.union(level)
    some = some.withColumn("_size", (F.length("gram") / 8).cast("int"))
    longer = some.filter("_size > 1")
    left, right = (some.select(F.col("gram").alias(f"_{side}"), F.col("a").alias(side)) for side in "lr")
    cut = (longer.select("gram", "_size", "a", F.explode(F.sequence(F.lit(1), F.col("_size") - 1)).alias("_k"))
           .withColumn("_l", F.expr("substring(gram, 1, 8 * _k)")).withColumn("_r", F.expr("substring(gram, 8 * _k + 1, 8 * _size)"))
           .join(left, "_l").join(right, "_r")
           .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as bigint)"))
           .groupBy("gram").agg(F.min(F.struct("score", "_k", "l", "r")).alias("_cut")))
    within = (longer.filter("_size > 2")
              .select("_size", "a", "gram", F.explode(F.sequence(F.lit(2), F.col("_size") - 1)).alias("_n"))
              .select("a", "gram", "_n", F.explode(F.sequence(F.lit(0), F.col("_size") - F.col("_n"))).alias("_at"))
              .groupBy(F.expr("substring(gram, 8 * _at + 1, 8 * _n)").alias("gram")).agg(F.max("a").alias("_around")))
    kept = longer.join(within, "gram", "left").filter(f"_around is null or 100 * _around < {COVERED} * a")
    return kept.join(cut, "gram").select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def _ranked(level: DataFrame, n: int, count: int) -> np.ndarray:
    """The most frequent phrases of a level as rows of ``n`` words, by rank."""
    best = level.orderBy(F.desc("a"), "gram").limit(count).select("gram").toPandas()["gram"]
    return np.frombuffer(b"".join(map(bytes, best)), np.uint64).reshape(-1, n)


def gram_keys(words: np.ndarray) -> np.ndarray:
    """One key for each row of words."""
    keys = words[:, 0]
    for k in range(1, words.shape[1]):
        keys = mix(keys * _STEP + words[:, k])
    return keys


def _bitmap(level: DataFrame, n: int, size: int) -> np.ndarray:
    """A bit for the key of every phrase of a level; the tasks send no more than the words of 64 bits that have one."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = gram_keys(np.frombuffer(b"".join(batch.column("gram").to_pylist()), np.uint64).reshape(-1, n)) & np.uint64((1 << size) - 1)
            yield pa.record_batch({"place": (keys >> np.uint64(6)).astype(np.int32), "bit": np.left_shift(np.uint64(1), keys & np.uint64(63)).view(np.int64)})

    bits = np.zeros(1 << size - 6, np.int64)
    found = level.select("gram").mapInArrow(places, "place int, bit bigint").groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)


def _is_marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(8 * len(bits) - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a batch, bounds and keys of its words, and a number for each word's piece.

    Equal words of different languages have different keys.
    """
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = word_bounds(data, offsets, ~(_BREAKS | _GAPS))
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs.dictionary.to_pylist()], np.uint64)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
    keys = mix(hasher(data)(starts, ends) ^ salts[langs.indices.to_numpy()[doc]]) if len(starts) else np.zeros(0, np.uint64)
    return data, starts, ends, keys, np.cumsum(_BREAKS[data])[starts] + doc if len(starts) else starts


def _binary(words: np.ndarray) -> pa.Array:
    """Rows of 64-bit words as a column of bytes."""
    width, data = 8 * words.shape[1], np.ascontiguousarray(words)
    offsets = np.arange(len(words) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        data, starts, ends, keys, _ = _words(batch)
        _, at, counts = np.unique(keys, return_index=True, return_counts=True)
        text = data.tobytes().lower()  # of bytes, this changes A-Z alone
        doc = np.searchsorted(utf8(batch.column("text"))[1], starts, "right") - 1
        langs = np.array(batch.column("lang").to_pylist(), object)
        yield pa.record_batch({"lang": pa.array(langs[doc[at]], pa.string()), "phrase": pa.array([text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.binary()).cast(pa.string()),
                               "gram": _binary(keys[at][:, None]), "count": counts})
        names, of = np.unique(langs.astype(str), return_inverse=True)
        all_words = np.bincount(of[doc], minlength=len(names))
        yield pa.record_batch({"lang": pa.array(names, pa.string()), "phrase": pa.nulls(len(names), pa.string()), "gram": pa.nulls(len(names), pa.binary()), "count": all_words})


def _count_grams(batches: Iterator[pa.RecordBatch], n: int, ranked: np.ndarray, ranked_words: np.ndarray, marked: np.ndarray, how: Counting) -> Iterator[pa.RecordBatch]:
    """Phrases of ``n`` words whose first and last ``n - 1`` words are marked, with their counts."""
    held, size = [], 0
    for batch in blocks(batches, "text"):
        *_, keys, piece = _words(batch)
        if len(keys) < n:
            continue
        parts = gram_keys(np.stack([keys[k:len(keys) - n + 2 + k] for k in range(n - 1)], 1))
        fine = _is_marked(marked, parts)
        at = np.flatnonzero(fine[:-1] & fine[1:] & (piece[:1 - n] == piece[n - 1:]))
        held.append((parts[at], np.stack([keys[at + k] for k in range(n)], 1)))
        size += len(at)
        if size >= how.together:
            yield from _count_pairs(*map(np.concatenate, zip(*held)), ranked, ranked_words, how)
            held, size = [], 0
    if size:
        yield from _count_pairs(*map(np.concatenate, zip(*held)), ranked, ranked_words, how)


def _ranks(keys: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """The rank of each key among the keys of ``ranked``, -1 if it has none."""
    if not len(ranked):
        return np.full(len(keys), -1)
    order = np.argsort(ranked)
    at = np.minimum(np.searchsorted(ranked[order], keys), len(ranked) - 1)
    return np.where(ranked[order][at] == keys, order[at], -1)


def _count_pairs(parts: np.ndarray, words: np.ndarray, ranked: np.ndarray, ranked_words: np.ndarray, how: Counting) -> Iterator[pa.RecordBatch]:
    """Count phrases, each a pair of its first words' key and its last word, tile by tile."""
    row, column = _ranks(parts, gram_keys(ranked)), _ranks(words[:, -1], ranked_words[:, 0])
    size, side = how.tile, -(-how.ranked // how.tile)
    tile = np.where((row >= 0) & (column >= 0), row // size * side + column // size, side * side)
    many = np.bincount(tile, minlength=side * side + 1) >= how.dense * size * size
    many[-1] = False
    for t in np.flatnonzero(many):
        here = tile == t
        cells = np.bincount(row[here] % size * size + column[here] % size, minlength=size * size)
        some = np.flatnonzero(cells)
        left, right = some // size + t // side * size, some % size + t % side * size
        yield pa.record_batch({"gram": _binary(np.hstack([ranked[left], ranked_words[right]])), "count": cells[some]})
    rest = np.flatnonzero(~many[tile])
    if len(rest):
        _, at, counts = np.unique(mix(parts[rest] * _STEP + words[rest, -1]), return_index=True, return_counts=True)
        yield pa.record_batch({"gram": _binary(words[rest[at]]), "count": counts})
