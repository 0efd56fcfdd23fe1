"""Phrases that keep together, against counting everything in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lapsewatch.llm.collocations import Counting, find_collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, gram string, a int"


def expected(rows, first=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, of in counts.items():
        phrases = {p: a for p, a in of.items() if a >= 30 and len(p) > 1}
        best = []
        for p, a in phrases.items():
            longer = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if 100 * max(longer, default=0) < 80 * a:
                score, k = min((2000000 * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:first], 1)]
    return sorted(out)


def made_up(seed, docs):
    """Texts of few words, so that many phrases are frequent; made up for the test."""
    rng = random.Random(seed)
    words = ["a", "b", "B", "c", "New", "york", "city", "é", "É", "ж", "x-y", "the "]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", ";", " !? "]
    texts = ["".join(rng.choice(words[:rng.randint(2, 12)]) + rng.choice(gaps) for _ in range(rng.randint(0, 80))) for _ in range(docs)]
    return [(text, rng.choice(["en", "en", "fr", None])) for text in texts]


@pytest.mark.parametrize("how", [Counting(), Counting(ranked=8, tile=4, dense=0.01, together=3000), Counting(ranked=5, tile=2, dense=100, bits=7)])
def test_like_counting_everything(spark, how):
    """Whatever is counted in tiles or as a list, and however full the bitmap is, results are the same."""
    rows = made_up(1, 250) + [(None, "en"), ("", "en"), (" .;", "de"), ("New York City " * 40 + "word " * 30_000, "de")]
    rows += [rows[0]] * 5
    docs = spark.createDataFrame([(i, *row, "x", "x", 1) for i, row in enumerate(rows)], SCHEMA).repartition(3)
    found = [tuple(row) for row in find_collocations(docs, how=how).collect()]
    assert sorted(found) == expected(rows)
    assert len(found) > 50


def test_first_phrases_and_no_rows(spark):
    rows = made_up(2, 250)
    docs = spark.createDataFrame([(i, *row, "x", "x", 1) for i, row in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, find_collocations(docs, 5).collect())) == expected(rows, 5)
    assert find_collocations(docs.limit(0)).isEmpty()
    assert find_collocations(docs.withColumn("text", docs.gram)).isEmpty()
