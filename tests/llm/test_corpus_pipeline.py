"""Stages of the corpus pipeline, on rows built here."""

import random

import corpus_pipeline


def test_texts_in_three_languages_stay(spark):
    # Invented languages, told apart by their syllables.
    rng = random.Random(3)
    speak = lambda stock, n: " ".join("".join(rng.choices(stock, k=3)) for _ in range(n))
    stocks = "ba da ga".split(), "osk ulf arn".split(), "бо ди ру".split()
    rows = [(i, speak(stocks[i % 3], 200), f"x{i % 3}") for i in range(60)]
    rows += [(100, " ".join(speak(s, n) for s, n in zip(stocks, (80, 40, 60))), None), (101, "123 !", None), (102, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {*range(60), 100}


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def words(start, count=40):
    return " ".join(f"w{start + k}" for k in range(count))


def test_one_of_each_group_of_copies_stays(spark):
    texts = [words(0), words(0), words(0, 41), words(500), None, "", words(900)]
    docs = documents(spark, [(i, text, "en", "a", 0) for i, text in enumerate(texts)] + [(None, words(0), "en", "a", 0)])
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id is not None) == [(False, i) for i in (0, 3, 4, 5, 6)]
    assert kept.filter("doc_id is null").count() == 1


def test_personal_data_goes_and_the_rest_stays(spark):
    """The address is made up for the test."""
    docs = documents(spark, [(1, "write to ann.lee@corp.example.com today", "en", "a", 9), (2, "nothing here", None, None, None), (3, None, "en", "a", 0)])
    found = {r.doc_id: r for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert "ann.lee" not in found[1].text and found[1].text.startswith("write to ") and found[1].text.endswith(" today")
    assert (found[2].text, found[3].text, found[1].n_chars) == ("nothing here", None, 9)


def test_mixed_sources_take_their_shares(spark):
    docs = documents(spark, [(i, words(i * 50, 30), "en", "ab"[i % 2], 0) for i in range(400)])
    taken = dict(corpus_pipeline.mixed_sources(spark, docs, "").groupBy("source").count().collect())
    assert abs(taken["a"] / (taken["a"] + taken["b"]) - 5 / 7) < 0.02  # weights 5 and 2


def test_stages_follow_each_other(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["known_language", "one_of_each", "without_personal_data", "mixed_sources", "packed_sequences"]
    assert pieces.count() > 0 and pieces.agg({"length": "max"}).first()[0] <= 1024
