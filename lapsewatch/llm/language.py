"""Label the languages of mixed-language texts.

The scripts of a word's letters leave only the languages written in them.
Byte triples score each word for those languages, and the Viterbi algorithm
finds the most likely sequence of languages, where every switch costs a
penalty.  Runs of words in one language become spans; the language with the
most letters is the document's.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapsewatch.llm.samples import labelled_sample
from lapsewatch.llm.textblocks import BLOCK_BYTES, blocks, utf8

#: Documents of each language that a model is fitted on at most.
SAMPLE = 2000
#: What a switch of language costs, as a natural logarithm of likelihood.
SWITCH = 12.0
#: A script is used by a language if it has at least this share of its letters.
SCRIPT_SHARE = 0.01
#: No language could be found.
UNKNOWN = "und"

FOUND = "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"

#: First code points of the ranges of scripts, each with the script's number; 9 stands for all others.
SCRIPTS = (
    (0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0700, 9),  # Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic
    (0x0750, 6), (0x0780, 9), (0x08A0, 6), (0x0900, 7), (0x0E00, 8), (0x0E80, 9), (0x10A0, 10), (0x1100, 11), (0x1200, 9),  # Indic, Thai, Georgian, Hangul
    (0x1C80, 3), (0x1C90, 10), (0x1CC0, 9), (0x1D00, 1), (0x1F00, 2), (0x2000, 1), (0x2C00, 9), (0x2C60, 1), (0x2C80, 9), (0x2DE0, 3),
    (0x2E80, 13), (0x3040, 12), (0x3100, 9), (0x3130, 11), (0x3190, 9), (0x31F0, 12), (0x3200, 9), (0x3400, 13), (0xA000, 9),  # kana, Han
    (0xA640, 3), (0xA6A0, 9), (0xA720, 1), (0xA800, 9), (0xA960, 11), (0xA980, 9), (0xAB30, 1), (0xAB70, 9), (0xAC00, 11), (0xD800, 9), (0xF900, 13),
    (0xFB00, 1), (0xFB13, 4), (0xFB1D, 5), (0xFB50, 6), (0xFE00, 9), (0xFE70, 6), (0xFF00, 1), (0xFF66, 12), (0xFFA0, 11), (0x10000, 9), (0x20000, 13))
#: A mark that belongs to the letter before it, such as a vowel sign.
MARK = -1


@lru_cache(maxsize=1)
def scripts() -> np.ndarray:
    """The script of every code point that Unicode calls a letter, ``MARK`` for marks, and 0 for all else."""
    starts, numbers = (np.array(column) for column in zip(*SCRIPTS))
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    script = numbers[np.searchsorted(starts, np.arange(len(kinds)), "right") - 1]
    return np.where(kinds == "L", script, np.where(kinds == "M", MARK, 0)).astype(np.int8)


SCRIPT_COUNT = max(number for _, number in SCRIPTS) + 1

TRIPLES = 1 << 16


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed byte triples, and the scripts each language uses."""

    languages: list[str]
    triples: np.ndarray  # languages x triples
    scripts: np.ndarray  # scripts x languages


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn a model from ``text`` and ``lang`` of at most ``sample`` documents of each language.

    Rows with a null ``lang`` are left out.  Without any labelled row the model
    knows no language.
    """
    rows = labelled_sample(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"),
                           docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(lang as string) label"), sample)
    parts = rows.select("text", "label").repartition(4).mapInArrow(_count, "label string, triples binary, scripts binary").collect()
    names = sorted({r.label for r in parts})
    if not names:
        return LanguageModel([], np.zeros((0, TRIPLES), np.float32), np.zeros((SCRIPT_COUNT, 0), bool))
    triples, scripts = np.zeros((TRIPLES, len(names))), np.zeros((SCRIPT_COUNT, len(names)))
    for r in parts:
        triples[:, names.index(r.label)] += np.frombuffer(r.triples, np.int64)
        scripts[:, names.index(r.label)] += np.frombuffer(r.scripts, np.int64)
    scores = np.log((triples + 0.5) / (triples.sum(0) + 0.5 * TRIPLES))
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    return LanguageModel(names, np.ascontiguousarray((scores - scores.mean(1, keepdims=True)).T, np.float32), used)


def label_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of every text, and its spans by language.

    ``docs`` needs ``text`` and the columns to ``keep``; kept columns with the
    name of a new one give way to it.  Returns one row per row: ``lang_pred``,
    ``score`` (the share of letters that lie in spans of that language) and
    ``spans`` with their ``start`` and ``end`` in characters.  Repeated rows get
    equal results, and a very long text is labelled as a whole.  A text that is
    null or has no letter is ``und`` with score 0 and no spans; equal scores go
    to the language first by name.
    """
    found = StructType.fromDDL(FOUND)
    kept = [c for c in keep if c not in found.names]
    rows = docs.select(*dict.fromkeys([*kept, "text"]))
    return rows.mapInArrow(lambda batches: (_label(b, model, kept) for b in blocks(batches, "text", BLOCK_BYTES * 8 // max(8, len(model.languages)))),
                           StructType([*docs.select(*kept).schema.fields, *found.fields]))


def _letters(data: np.ndarray) -> np.ndarray:
    """The script of the letter that begins at each byte, or ``MARK``; 0 for other bytes and characters."""
    script, table = np.zeros(len(data), np.int8), scripts()
    plain = data < 0x80
    script[plain] = table[data[plain]]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        kind = data[lead].astype(np.int64)
        code = np.where(kind < 0xE0, kind & 0x1F, np.where(kind < 0xF0, kind & 0x0F, kind & 0x07))
        for k in (1, 2, 3):
            more = kind >= (0xC0, 0xE0, 0xF0)[k - 1]
            code = np.where(more, code << 6 | data[np.minimum(lead + k, len(data) - 1)] & 0x3F, code)
        script[lead] = table[code]
    return script


def _words(texts: pa.Array):
    """Bytes, letters by script, hashed byte triples, and bounds of the words of letters.

    Marks belong to words but are no letters, and no word is made of them alone.
    """
    data, offsets = utf8(texts)
    script = _letters(data)
    inside = script != 0
    follow = data & 0xC0 == 0x80
    for _ in range(3):  # bytes that continue a letter belong to it
        inside[1:] |= follow[1:] & inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts = np.flatnonzero((edge[:-1] == 1) | (cut[:-1] & inside))
    ends = np.flatnonzero(np.concatenate([[False], inside]) & ((edge == -1) | cut))
    if len(starts):
        some = np.maximum.reduceat(script, starts) > 0
        starts, ends = starts[some], ends[some]
    script = np.maximum(script, 0)
    plain = np.where(inside, data, 32).astype(np.uint32)
    plain[(plain >= 65) & (plain <= 90)] += 32
    padded = np.concatenate([[32], plain, [32]]).astype(np.uint32)
    triple = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    triple = triple * np.uint32(2654435761) >> np.uint32(16)
    return data, offsets, script, triple, starts, ends, np.searchsorted(starts, offsets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in blocks(batches, "text"):
        _, offsets, script, triple, *_ = _words(batch.column("text"))
        for i, label in enumerate(batch.column("label").to_pylist()):
            a, b = offsets[i], offsets[i + 1]
            of = counts.setdefault(label, (np.zeros(TRIPLES, np.int64), np.zeros(SCRIPT_COUNT, np.int64)))
            of[0][:] += np.bincount(triple[a:b], minlength=TRIPLES)
            of[1][:] += np.bincount(script[a:b], minlength=len(of[1])) * (np.arange(len(of[1])) > 0)
    if counts:
        yield pa.record_batch({"label": list(counts), "triples": [t.tobytes() for t, _ in counts.values()],
                               "scripts": [s.tobytes() for _, s in counts.values()]})


def _label(batch: pa.RecordBatch, model: LanguageModel, keep: list[str]) -> pa.RecordBatch:
    data, offsets, script, triple, starts, ends, first = _words(batch.column("text"))
    n, k = batch.num_rows, len(model.languages)
    if not len(starts) or not k:
        return _rows(batch.select(keep), [UNKNOWN] * n, np.zeros(n), np.zeros(n + 1, np.int32), [], [], [])
    scores, sums = np.empty((len(starts), k), np.float32), np.zeros(len(data) + 1)
    for language, own in enumerate(model.triples):
        np.cumsum(own[triple], dtype=np.float64, out=sums[1:])
        scores[:, language] = sums[ends] - sums[starts]
    allowed = model.scripts[np.maximum.reduceat(script, starts)]
    narrowed = allowed.any(1) & ~allowed.all(1)
    scores[narrowed] = np.where(allowed[narrowed], scores[narrowed], -1e4)
    state = viterbi(scores, first, SWITCH)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(script > 0, out=letters[1:])
    size = letters[ends] - letters[starts]
    doc = np.repeat(np.arange(n), np.diff(first))
    share = np.bincount(doc * k + state, size, n * k).reshape(n, k)
    best, total = share.argmax(1), share.sum(1)
    names = np.array([*model.languages, UNKNOWN], object)
    new = np.ones(len(state), bool)
    new[1:] = (state[1:] != state[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(state)) - 1
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum(data & 0xC0 != 0x80, out=chars[1:])
    begin = chars[offsets[doc[at]]]
    return _rows(batch.select(keep), names[np.where(total > 0, best, k)], share.max(1) / np.maximum(total, 1),
                 np.searchsorted(doc[at], np.arange(n + 1)).astype(np.int32),
                 chars[starts[at]] - begin, chars[ends[last]] - begin, names[state[at]])


def _rows(batch: pa.RecordBatch, names, scores, first, start, end, lang) -> pa.RecordBatch:
    spans = pa.StructArray.from_arrays(
        [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(lang, pa.string())], ["start", "end", "lang"])
    kept = dict(zip(batch.schema.names, batch.columns))
    return pa.record_batch({**kept, "lang_pred": pa.array(names, pa.string()),
                            "score": pa.array(scores, pa.float64()), "spans": pa.ListArray.from_arrays(first, spans)})


def viterbi(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The best state of every word, where words ``first[i]`` to ``first[i + 1]`` are a sequence of their own.

    All sequences take their next step together, the longest first.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    sizes, begins = sizes[order], first[:-1][order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    back = np.empty(scores.shape, np.int16)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        now = best[:n]
        top = now.argmax(1)
        other = now[np.arange(n), top][:, None] - switch
        word = begins[:n] + t
        back[word] = np.where(now >= other, own, top[:, None])
        best[:n] = np.maximum(now, other) + scores[word]
    state, out = best.argmax(1).astype(np.int16), np.empty(len(scores), np.int64)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        word = begins[:n] + t
        out[word] = state[:n]
        state[:n] = back[word, state[:n]]
    return out
