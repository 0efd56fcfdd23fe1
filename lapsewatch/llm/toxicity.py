"""Score toxicity with a weighted finite-state grammar of clauses.

Small machines recognise insults, threats, targets, negation and reported
speech.  Composed, they read a sentence from left to right and put each insult
or threat into one of a few kinds of clause: aimed at someone or not, negated,
or only reported.  A logistic model weighs the clauses found in a text.  The
insults are a few given words and those that labelled documents teach.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.samples import labelled_sample
from lapsewatch.llm.shingles import shingle_sets, signatures
from lapsewatch.llm.textblocks import blocks, hasher, utf8, word_bounds

#: Labelled documents of each class that a model is fitted on at most, and words and stems that it learns at most.
SAMPLE, LEXICON = 4000, 5000
#: A learned insult occurs in this share of toxic documents, in so many, and so much likelier than in others.
SHARE, DOCUMENTS, LIKELIER = 0.01, 3, 40
#: Letters in a stem, which stands for all words that begin with it.
STEMS = range(4, 8)

#: Words that the machines know, in English, German, French and Spanish.
INSULTS = "idiot moron stupid scum loser dumb dummkopf abschaum versager imbécile ordure crétin idiota imbécil escoria".split()
THREATS = "kill hurt destroy beat burn töten umbringen vernichten schlagen tuer détruire frapper brûler matar destruir golpear quemar".split()
TARGETS = "you your he she they him her them du dich dir ihr euch sie ihn tu toi vous ils elle te usted ustedes ellos ella".split()
NEGATIONS = "not never no don't isn't aren't nicht kein keine nie niemals pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says called wrote claimed quoted sagte sagt nannte schrieb dit disait écrit appelé dijo dice llamó escribió".split()

#: How many words a negation reaches over, and how near a target makes a clause aimed.
REACH, AIM = 3, 4

#: The kinds of clause, in the order of a text's counts.
KINDS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "aimed threat", "negated threat", "reported threat")

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[c for c in range(128) if not chr(c).isalpha() and c != ord("'")]] = False
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


@dataclass
class ToxicityModel:
    """Insults, where one that ends in ``*`` is a stem, and the weights of the clauses."""

    insults: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 6.0, 1.0, 1.0, 2.0, 3.0, 2.0, 0.5, 1.0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn insults and clause weights from at most ``sample`` documents of either label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Without documents of both
    labels the given words and weights stand.
    """
    rows = labelled_sample(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"),
                           labels.selectExpr("cast(doc_id as bigint) doc_id", "cast(toxic as int) label").filter("label in (0, 1)").dropDuplicates(), sample)
    words = rows.mapInArrow(_distinct_words, "label int, copies int, words array<string>").select("label", "copies", F.explode("words").alias("word"))
    # Copies of one document teach no more than one of them.
    toxic, clean = (F.count_distinct(F.when(F.col("label") == k, F.col("copies"))) for k in (1, 0))
    of = words.filter("word = ''").agg(toxic.alias("toxic"), clean.alias("clean")).first()
    if not of.toxic or not of.clean:
        return ToxicityModel(INSULTS)
    share = F.col("toxic") / of.toxic
    learned = (words.filter("word <> ''").groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))
               .filter((share >= SHARE) & (F.col("toxic") >= DOCUMENTS) & (share >= LIKELIER * (F.col("clean") + 0.1) / of.clean))
               .orderBy(F.desc("toxic"), F.desc(F.length("word")), "word").limit(LEXICON).select("word", "toxic").collect())
    # Of stems and words in as many documents the longest says it all; words of a known stem add nothing.
    known: dict[str, int] = {}
    for word, count in learned:
        if not any(word[:n] + "*" in known for n in STEMS) and not any(
                n == count and longer.startswith(word[:-1]) for longer, n in known.items() if word.endswith("*")):
            known[word] = count
    insults = [*INSULTS, *known]
    lexicon = _lexicon(insults)
    found = rows.mapInArrow(lambda batches: _counts(batches, lexicon), "label int, counts array<double>").groupBy("label", "counts").count().collect()
    x = np.array([r.counts for r in found])
    return ToxicityModel(insults, _logistic(x, np.array([r.label for r in found]), np.array([r["count"] for r in found], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """How likely each text is toxic.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row: ``score`` from 0 to 1 and ``clauses``, the number of
    clauses found of each kind.  A null or empty text has no clauses and the
    score that goes with none.
    """
    lexicon, weights = _lexicon(model.insults), model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            counts = clause_counts(batch.column("text"), lexicon)
            kinds = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in counts.T], [k.replace(" ", "_") for k in KINDS])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(_likely(_strengths(counts), weights)), "clauses": kinds})

    fields = ",".join(f"{k.replace(' ', '_')}:int" for k in KINDS)
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, f"doc_id bigint, score double, clauses struct<{fields}>"))


_WORDS = re.compile(r"[a-z'\x80-\U0010ffff]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and stems of each text, with an empty one that all texts have, and a number that copies share."""
    for batch in blocks(batches, "text"):
        copies = signatures(*shingle_sets(batch.column("text")), 1)[:, 0].view(np.int32)
        words = [set(_WORDS.findall((t or "").translate(_LOWER))) for t in batch.column("text").to_pylist()]
        yield pa.record_batch({"label": batch.column("label"), "copies": copies,
                               "words": pa.array([["", *w, *{x[:n] + "*" for x in w for n in STEMS if len(x) > n}] for w in words])})


def _lexicon(insults: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes of what the machines know and what each is: whole words under 0, stems under their bytes."""
    stems: dict[int, dict[str, int]] = {}
    for stem in (w[:-1] for w in insults if w.endswith("*")):
        stems.setdefault(len(stem.encode()), {})[stem] = 1
    kinds = {}
    for code, words in ((5, REPORTS), (4, NEGATIONS), (3, TARGETS), (2, THREATS), (1, insults)):
        kinds |= dict.fromkeys(words, code)
    out = {}
    for size, known in {0: kinds, **stems}.items():
        data, offsets = utf8(pa.array(list(known)))
        hashes = hasher(data)(offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        out[size] = hashes[order], np.array(list(known.values()), np.int8)[order]
    return out


def clause_counts(texts: pa.Array, lexicon: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For every text, the number of clauses of each kind."""
    data, offsets = utf8(texts)
    out = np.zeros((len(offsets) - 1, len(KINDS)))
    starts, ends, _ = word_bounds(data, offsets, WORD_BYTES)
    if not len(starts):
        return out
    hash_of, code = hasher(data), np.zeros(len(starts), np.int8)
    for size, (hashes, codes) in lexicon.items():
        words = hash_of(starts, np.minimum(ends, starts + size) if size else ends)
        at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
        code = np.where((hashes[at] == words) & (code == 0), codes[at], code)
    hits = np.flatnonzero((code == 1) | (code == 2))
    if not len(hits):
        return out
    # Sentences end at full stops and at the end of each text.
    stops = np.union1d(np.flatnonzero(_ENDS[data]), offsets[1:] - 1)
    sentence = np.searchsorted(stops, starts)
    known = np.flatnonzero(code)
    for s in np.unique(sentence[hits]):
        inside = known[np.searchsorted(sentence[known], s):np.searchsorted(sentence[known], s, "right")]
        doc = np.searchsorted(offsets, starts[inside[0]], "right") - 1
        for kind in read_clause([(int(i), int(code[i])) for i in inside]):
            out[doc, kind] += 1
    return out


def read_clause(words: list[tuple[int, int]]) -> list[int]:
    """Run the composed machines over a sentence's known words, given with their places.

    The state is whether speech is reported, how far a negation reaches and the
    places of targets.
    """
    targets = [i for i, code in words if code == 3]
    reported, negated, kinds = False, -1, []
    for i, code in words:
        if code == 5:
            reported = True
        elif code == 4:
            negated = i + REACH
        elif code in (1, 2):
            form = 3 if reported else 2 if i <= negated else 1 if any(abs(i - t) <= AIM for t in targets) else 0
            kinds.append(4 * (code - 1) + form)
    return kinds


def _strengths(counts: np.ndarray) -> np.ndarray:
    """What the weights apply to: an aimed clause also counts as one that is not, so its weight is what aiming adds."""
    counts = counts.copy()
    counts[:, [0, 4]] += counts[:, [1, 5]]
    return np.log1p(counts)


def _counts(batches: Iterator[pa.RecordBatch], lexicon) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        yield pa.record_batch({"label": batch.column("label"), "counts": pa.array(list(clause_counts(batch.column("text"), lexicon)), pa.list_(pa.float64()))})


def _likely(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))


def _logistic(counts: np.ndarray, labels: np.ndarray, rows: np.ndarray, prior: float = 0.02) -> np.ndarray:
    """Weights by Newton's method, drawn towards those of a model that knows no labels."""
    x = np.column_stack([np.ones(len(counts)), _strengths(counts)])
    start = ToxicityModel({}).weights
    weights = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (rows * (labels - p)) - prior * rows.sum() ** 0.5 * (weights - start)
        curve = (x * (rows * p * (1 - p))[:, None]).T @ x + prior * rows.sum() ** 0.5 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1, 3 / max(np.abs(step).max(), 1e-9))
    return weights
