"""Licence notices against a search of every place in plain Python."""

import re

from lapsewatch.llm.licences import NOTICES, PHRASES, Notice, rare_words, scan_licences

#: Texts made up for the test.
TEXTS = [
    None, "", "   ", "...", "cc by", " CC-BY, cc by; CC\nBY cc", "by cc", "All rights reserved. all-rights RESERVED!", "éall rights reserved",
    "GNU General Public License, version 3. General public licence, general public license", "(c) 2020 All rights reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "Released under the MIT license.", "MIT license", "the mit licence", "Licensed under the Apache License, Version 2.0", "Key cc by",
    "word " * 50_000 + "licensed under CC BY-NC 4.0. " + "All rights reserved " * 3,
]


def places(text, notice):
    """All places of a notice: beginning and words in their places."""
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    own, key = notice.text.split(), notice.key.split()
    begin = next(k for k in range(len(own)) if own[k:k + len(key)] == key)
    for at in range(len(words)):
        if words[at:at + len(key)] == key:
            start = at - begin
            same = sum(0 <= start + k < len(words) and words[start + k] == word for k, word in enumerate(own))
            yield notice.label, max(start, 0), len(own), same / len(own)


def test_notices_like_a_search_of_every_place(spark):
    rows = [(i, text, 1, 2) for i, text in enumerate(TEXTS)] + [(4, "cc by", 1, 2), (None, "cc by", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, word int").repartition(3)
    found = scan_licences(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.n_words == len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (row.text or "").lower()))
        assert sorted(map(tuple, row.notices)) == sorted(p for notice in PHRASES + NOTICES for p in places(row.text, notice))
    labels = {row.doc_id: {p.label for p in row.notices} for row in found}
    assert labels[11] == labels[12] == {"mit"} and labels[15] == {"apache-2.0"} and labels[17] == {"cc-by", "cc-by-nc", "reserved"}
    assert scan_licences(docs.limit(0)).isEmpty()


def test_notices_are_looked_up_by_their_rarest_words(spark):
    docs = spark.createDataFrame([("a b c x",), ("a b y",), ("a b z",), ("b c",)], "text string").selectExpr("split(text, ' ') _words")
    assert rare_words(docs, (Notice("one", "so a b c d", "a b c d"),)) == [[("d", 4), ("c", 3)]]
