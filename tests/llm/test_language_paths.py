"""Labels of languages: every letter counts, any number of languages, and the best path."""

import itertools
import unicodedata
import zlib

import numpy as np
import pyarrow as pa

from lapsewatch.llm import jobs
from lapsewatch.llm.language import LanguageModel, SCRIPT_COUNT, TRIPLES, _label, _letters, fit_languages, label_languages, scripts, viterbi


def test_letters_are_those_of_unicode():
    for code in itertools.chain(range(0xD800), range(0xE000, 0x30000, 7)):
        data = np.frombuffer(chr(code).encode(), np.uint8)
        assert (_letters(data)[0] > 0) == unicodedata.category(chr(code)).startswith("L")
    assert scripts()[ord("я")] == 3 and scripts()[ord("é")] == 1 and scripts()[ord("字")] == 13


def test_texts_with_and_without_letters():
    model = LanguageModel(["xx"], np.zeros((1, TRIPLES), np.float32), np.ones((SCRIPT_COUNT, 1), bool))
    texts = ["ދިވެހި", "ܣܘܪܝܝܐ", "ߒߞߏ", "٣٤٥", "123 !", "́́", "", None, "हिन्दी"]
    rows = _label(pa.record_batch({"text": texts}), model, []).to_pylist()
    assert [r["lang_pred"] for r in rows] == ["xx", "xx", "xx", "und", "und", "und", "und", "und", "xx"]
    assert len(rows[-1]["spans"]) == 1 and rows[-1]["spans"][0]["end"] == len(texts[-1])


def test_path_is_the_best_of_all():
    rng = np.random.default_rng(7)
    sizes = [0, 1, 5, 6, 3, 0, 6]
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 2, (first[-1], 3)).astype(np.float32)
    path = viterbi(scores, first, 1.5)

    def value(states, part):
        return sum(part[i, s] for i, s in enumerate(states)) - 1.5 * sum(a != b for a, b in zip(states, states[1:]))

    for a, b in zip(first, first[1:]):
        best = max((value(states, scores[a:b]) for states in itertools.product(range(3), repeat=b - a)), default=0)
        assert abs(value(path[a:b], scores[a:b]) - best) < 1e-4


def test_two_hundred_languages(spark):
    """Every language has words of its own; made up for the test."""
    names = [f"l{i:03d}" for i in range(200)]
    words = [[f"{chr(97 + i % 26)}{chr(97 + i // 26)}{c}{chr(97 + i % 26)}" for c in "aeiou"] for i in range(200)]
    rows = [(i + 200 * k, " ".join(words[i] * 3), names[i]) for i in range(200) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = label_languages(docs, fit_languages(docs), ["lang"]).collect()
    assert len(found) == 400 and all(r.lang_pred == r.lang for r in found)
    assert label_languages(docs.limit(0), fit_languages(docs.limit(0))).isEmpty()


def test_held_out_labels_change_nothing(spark, tmp_path):
    """Labels of the held-out fifth are swapped; no prediction may move."""
    rows = [(i, ("the cat and the dog " if i % 2 else "der Hund und die Katze ") * 5, "en" if i % 2 else "de", "s") for i in range(60)]
    swapped = [(i, text, "fr" if zlib.crc32(str(i).encode()) % 5 == 0 else lang, s) for i, text, lang, s in rows]
    found = []
    for name, part in (("a", rows), ("b", swapped)):
        spark.createDataFrame(part, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found.append(sorted(map(str, jobs.document_languages(spark, f"{tmp_path}/{name}").collect())))
    assert found[0] == found[1] and len(found[0]) == 60
