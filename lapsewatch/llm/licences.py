"""Find licence notices in documents through an index of their rare words.

Every notice is a sequence of words, some of which form its key phrase.  The
index holds a notice under the two words of its key phrase that the fewest
documents contain, with their positions.  Where a document has one of these
words, the notice would begin that many words before.  Only where both words
agree on the beginning is the key phrase compared, word by word.

Everything is built from Spark's own functions on arrays, so a document's words
never leave the executor that reads them.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence notice in small letters.  Words outside the key phrase may differ in a document."""

    label: str
    text: str
    key: str


#: Plain phrases that tell a licence on their own.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

#: Usual notices of well-known licences.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "use copy modify and or distribute this software"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge to any person"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

#: Words of each key phrase under which a notice is found.
RARE = 2

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """All columns of ``docs`` with the number of words in ``n_words`` and the licence notices in ``notices``.

    ``docs`` needs ``text``; columns named like the new ones give way to them, and
    ``_words`` and ``_found`` are dropped.
    A-Z are read as a-z, and words are runs of a-z, 0-9 and characters beyond
    ASCII.  Every place of a notice has its ``label``, the ``start`` and
    ``length`` of the notice in words (from 0; a start before the text counts as
    0) and ``share``, the part of its words that stand in their places.  A null
    or empty text has no words and no notices; repeated rows get equal results.
    """
    rows = docs.drop("n_words", "notices")
    parts = F.split(F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _CAPITALS, _CAPITALS.lower()), _BETWEEN)
    # A text that begins or ends between words has an empty word there.
    words = rows.withColumn("_words", parts).withColumn("_words", F.slice(
        "_words", F.when(F.col("_words")[0] == "", 2).otherwise(1),
        F.size("_words") - (F.col("_words")[0] == "").cast("int") - ((F.size("_words") > 1) & (F.element_at("_words", -1) == "")).cast("int")))
    postings = rare_words(words.select("_words"), notices)
    found = F.transform(F.col("_words"), lambda word, at: F.when(word.isin({word for rare in postings for word, _ in rare}), F.struct(at.alias("at"), word.alias("word"))))
    indexed = words.withColumn("n_words", F.size("_words").cast("bigint")).withColumn("_found", F.filter(found, lambda x: x.isNotNull()))
    places = F.concat(*[_places(notice, rare) for notice, rare in zip(notices, postings)])
    return indexed.withColumn("notices", F.when(F.size("_found") > 0, places).otherwise(F.array().cast(_PLACES))).drop("_words", "_found")


_PLACES = "array<struct<label:string,start:bigint,length:int,share:double>>"


def rare_words(docs: DataFrame, notices: tuple[Notice, ...]) -> list[list[tuple[str, int]]]:
    """For each notice, the words of its key phrase that the fewest documents contain, and their positions in the notice.

    ``docs`` has the words of each document in ``_words``.  The driver gets one
    number for each word of the key phrases.
    """
    known = sorted({word for notice in notices for word in notice.key.split()})
    count = dict(map(tuple, docs.select(F.explode(F.array_intersect("_words", F.array(*map(F.lit, known)))).alias("word")).groupBy("word").count().collect()))
    out = []
    for notice in notices:
        begin = _position(notice)
        places = [(word, begin + k) for k, word in enumerate(notice.key.split())]
        out.append(sorted(places, key=lambda place: (count.get(place[0], 0), place))[:RARE])
    return out


def _position(notice: Notice) -> int:
    """Where a notice's key phrase begins, in words."""
    text, key = notice.text.split(), notice.key.split()
    return next(k for k in range(len(text)) if text[k:k + len(key)] == key)


def _places(notice: Notice, rare: list[tuple[str, int]]) -> Column:
    """All places of a notice in ``_words``, given where its rare words were found."""
    def starts(word: str, position: int) -> Column:
        return F.transform(F.filter("_found", lambda x: x["word"] == word), lambda x: x["at"] - position)

    def is_there(start: Column) -> Column:
        begin = _position(notice)
        return reduce(Column.__and__, [F.get("_words", start + begin + k) == word for k, word in enumerate(notice.key.split())])

    text = notice.text.split()
    together = reduce(F.array_intersect, [starts(*place) for place in rare])

    def place(start: Column) -> Column:
        same = F.filter(F.array(*map(F.lit, text)), lambda word, k: F.get("_words", start + k) == word)
        return F.struct(F.lit(notice.label).alias("label"), F.greatest(start, F.lit(0)).cast("bigint").alias("start"),
                        F.lit(len(text)).alias("length"), (F.size(same) / len(text)).alias("share"))

    return F.transform(F.filter(together, is_there), place).cast(_PLACES)
