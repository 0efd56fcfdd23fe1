"""Pack documents into fixed-length token sequences with little padding.

Documents stay in the order they are read.  Where a sequence ends is chosen by
dynamic programming over all document and sentence ends: the total of padding
and of penalties for cutting inside a document is as small as it can be.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lapsewatch.llm.textblocks import blocks

#: Tokens in a sequence.
LENGTH = 1024
#: The token that ends every document.
END = 0
#: What a cut inside a document costs, in tokens of padding: after a sentence, and elsewhere.
SENTENCE_CUT, OTHER_CUT = 4, 64
#: What one more sequence costs, so that equal padding is reached with fewer of them.
SEQUENCE = 1
#: Tokens that are packed together at least, before the next sequence starts with a new document.
TOGETHER = 200_000

SCHEMA = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts beyond Latin letters and common punctuation, or with very long runs, go to the slower encoder.
_SPACE = r"\t-\r \x{a0}"
_UNUSUAL = rf"[^\x00-\x1b\x20-\x{{84}}\x{{86}}-ɏ‐-‧‰-⁞€]|[^{_SPACE}]{{300}}|[{_SPACE}]{{300}}"


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Cut all texts into pieces and place each piece in a sequence of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library, readable by every executor.  A document is its text's tokens and
    ``END``; a null or empty text is ``END`` alone.  Returns one row per piece:
    ``start`` and ``length`` within the document's ``doc_tokens``, the token ids
    as little-endian 32-bit integers in ``tokens``, and ``sequence_id`` and
    ``offset`` where the piece lies.  A sequence is padded to ``length`` unless
    its own length is a power of two.  Repeated rows are packed as often as they
    occur; a null ``doc_id`` stays null.
    """
    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return rows.mapInArrow(lambda batches: _pack(batches, tokenizer, length), SCHEMA)


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """The token ids of texts, and under ``ends`` whether each token can end a sentence.

    The ids are those of the tokenizers library.  Ordinary texts are encoded by
    a faster library from the same vocabulary; strings that name special tokens
    are ordinary text.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level vocabularies show bytes without a printable form as characters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        return [np.array(slow.encode(t, add_special_tokens=False).ids, np.uint32) if unusual else fast.encode_to_numpy(t, disallowed_special=())
                for t, unusual in zip(texts.to_pylist(), pc.match_substring_regex(texts, _UNUSUAL).to_pylist())]

    encode.ends = np.zeros(max(ranks.values()) + len(special) + 1, bool)
    for token, i in ranks.items():
        encode.ends[i] = token.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?") or token.endswith(b"\n")
    return encode


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int) -> Iterator[pa.RecordBatch]:
    encode, sequence, held, size = encoder(path), TaskContext.get().partitionId() << 33, [], 0
    for batch in blocks(batches, "text"):
        for doc, tokens in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
            held.append((doc, np.append(tokens, np.uint32(END))))
            size += len(tokens) + 1
        if size >= TOGETHER:
            pieces, count = _place(held, encode.ends, length, sequence)
            yield pieces
            sequence, held, size = sequence + count, [], 0
    if held:
        yield _place(held, encode.ends, length, sequence)[0]


def _place(docs: list[tuple[int, np.ndarray]], sentence_ends: np.ndarray, length: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of these documents, and the number of sequences they fill."""
    sizes = np.array([len(t) for _, t in docs])
    tokens, begins = np.concatenate([t for _, t in docs]).astype("<u4"), np.cumsum(sizes) - sizes
    ends = np.append(begins[1:], len(tokens))
    price = np.full(len(tokens) + 1, -1)
    price[1:][sentence_ends[tokens]] = SENTENCE_CUT
    price[ends] = 0
    price[0] = 0
    cuts = choose_cuts(price, length)
    at = np.union1d(begins, cuts[:-1])
    doc, seq = np.searchsorted(begins, at, "right") - 1, np.searchsorted(cuts, at, "right") - 1
    lengths = np.diff(np.append(at, len(tokens)))
    return pa.record_batch({
        "doc_id": pa.array([docs[i][0] for i in doc], pa.int64()), "start": pa.array(at - begins[doc]), "length": pa.array(lengths),
        "tokens": pa.array([tokens[a:a + n].tobytes() for a, n in zip(at, lengths)], pa.binary()),
        "doc_tokens": pa.array(sizes[doc]), "sequence_id": pa.array(sequence + seq), "offset": pa.array(at - cuts[seq])}), len(cuts) - 1


def choose_cuts(price: np.ndarray, length: int) -> np.ndarray:
    """Where sequences begin and end, at the least total of padding, prices and ``SEQUENCE``.

    ``price`` has the price of a cut before each token and after the last, -1
    where none is wanted; the first and last are always cut.  Only where the
    next wanted cut is out of a sequence's reach are others allowed, at
    ``OTHER_CUT``.
    """
    at = np.flatnonzero(price >= 0)
    if len(far := np.flatnonzero(np.diff(at) > length // 2)):
        step = max(1, length // 16)
        more = np.concatenate([np.arange(at[i] + step, at[i + 1], step) for i in far])
        price = price.copy()
        price[more] = OTHER_CUT
        at = np.union1d(at, more)
    # Windows that need no padding though they are short: their length is a power of two.
    into, out_of = [], []
    for size in 2 ** np.arange(length.bit_length()):
        start = np.searchsorted(at, at - size)
        full = np.flatnonzero((at >= size) & (at[start] == at - size))
        into.append(full)
        out_of.append(start[full])
    into, out_of = np.concatenate(into), np.concatenate(out_of)
    order = np.argsort(into, kind="stable")
    exact, nth = list(zip(into[order].tolist(), out_of[order].tolist())), 0
    exact.append((len(at), 0))
    places, prices = at.tolist(), price[at].tolist()
    cost, back = [0] * len(places), [0] * len(places)
    # A window from i to j costs cost[i] + length - (j - i): the least cost[i] + i within reach leads the queue.
    queue = deque([0])
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0]] < here - length:
            queue.popleft()
        i = queue[0]
        best = cost[i] + length - here + places[i]
        while exact[nth][0] == j:
            k = exact[nth][1]
            if cost[k] <= best:
                best, i = cost[k], k
            nth += 1
        cost[j], back[j] = best + prices[j] + SEQUENCE, i
        least = cost[j] + here
        while queue and cost[queue[-1]] + places[queue[-1]] >= least:
            queue.pop()
        queue.append(j)
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = back[j]
        cuts.append(places[j])
    return np.array(cuts[::-1])
