"""Replace personal data by surrogates of the same form.

Every detected value is exchanged for another of its kind: digits for digits,
letters for letters of the same script and case, a card number for one with a
check digit as right as before.  The exchange is a keyed permutation of all
values of that form, so a value gets the same surrogate wherever it occurs, two
values never share one, and none stands for itself.  In names, vowels stand for
vowels and consonants for consonants, and a last "a" stays, which marks women's
names in many languages; so no title is needed to tell whose name it is.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapsewatch.llm.textblocks import blocks

#: Titles that names follow, in Latin and in Cyrillic letters.
TITLES = "Mr Sir Herr Herrn Monsieur Señor Sr господин Mrs Ms Miss Frau Madame Mme Señora Sra госпожа Dr Prof".split()

#: Common first names; with a family name behind them they need no title.
FIRST_NAMES = """Adam Alexander Alice Andrea Andrew Anna Anthony Barbara Benjamin Brian Carlos Carmen Catherine Charles Charlotte Christian Christine Claire
Claudia Daniel David Diego Dmitri Edward Elena Elizabeth Emily Emma Eric Fernando Francisco François Frank Franz George Hannah Hans Heinrich Helen Henry Isabel
Ivan Jack Jacques James Jane Jean Jennifer Jessica Joan John José Joseph Juan Julia Karen Karl Katherine Kevin Klaus Laura Linda Louis Lucas Lucía Luis Manuel
Marco Margaret María Marie Mark Martin Mary Matthew Michael Miguel Monika Nancy Natalia Nicolas Nikolai Olga Olivia Oliver Otto Pablo Patricia Paul Pedro Peter
Philippe Pierre Rachel Rebecca Richard Robert Sabine Samuel Sandra Sarah Sergei Sofia Stefan Stephen Susan Tatiana Thomas Tom Ursula Victor Walter William
Wolfgang Анна Борис Владимир Дмитрий Елена Иван Мария Михаил Наталья Николай Ольга Пётр Сергей Татьяна Юрий""".split()

#: Words in small letters within names, and words that begin a sentence rather than go on with a name.
PARTICLES = "van von der den de del della di da dos das du la le ten ter zu zur bin ibn al".split()
OPENINGS = "The This That These Those In On At To Of For From With By As If It Is Was He She They We You And But Or Not When Then There An A I".split()

_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-Я]"
_NAME = _CAPITAL + r"(?:\w|['’](?!s\b)(?=\w)|-(?=\w))+"
#: What may stand before a name that belongs to the same person: initials and particles.
_BEFORE = rf"(?:{_CAPITAL}(?:\. ?| )|(?:{'|'.join(PARTICLES)}) )*"
_NEXT = rf" (?!(?:{'|'.join(OPENINGS)}) (?!{_CAPITAL}))(?!(?:{'|'.join(OPENINGS[:-2])})\b){_BEFORE}"
#: What is detected, in this order where two begin at the same place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}\b",
    "secret": r"\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\b\s*[=:]\s*[\"']?(?P<secret>[^\s\"']{6,})",
    "key": r"\b(?:AKIA|ASIA)(?P<key>[A-Z0-9]{16})\b",
    "iban": r"\b[A-Z]{2}(?P<iban>\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)",
    "ip": r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\w]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+.])(?:\+\d{1,3}[ .-]?(?P<phone>(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4})|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4})(?![\w]|-\d)",
    "person": rf"\b(?P<person>(?:{'|'.join(FIRST_NAMES)})(?:{_NEXT}{_NAME})+)",
    "name": r"\b(?P<title>" + "|".join(TITLES) + r")\b\.? (?P<name>" + f"{_BEFORE}{_NAME}(?:{_NEXT}{_NAME})*|{_CAPITAL}\\b\\.?)",
}
_DETECT = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS.items()))
#: A text without a title and a capital holds no name; one without any of the others holds nothing else to detect.
_TITLED = "(?:" + "|".join(TITLES) + r")\.? (?:(?:" + "|".join(PARTICLES) + r") )*\p{Lu}"
_HINT = _TITLED + rf"|\b(?:{'|'.join(FIRST_NAMES)}) " + r"|\d[ .-]?\d|@|(?:ASIA|AKIA)|(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]"

#: Characters that are exchanged within their own kind; all others stay.
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя",
              "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
_PLACE = {c: (alphabet, i) for alphabet in _ALPHABETS for i, c in enumerate(alphabet)}
#: Letters of names that are exchanged within their own kind, so that the new name can be spoken.
_SOUNDS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûüýÿœ", "çðñþßćčďğłńňřśşšťźżž", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь")
_SOUND = {c: (alphabet, i) for alphabet in _SOUNDS for i, c in enumerate(alphabet)}
#: Characters that are exchanged as one number.
TOGETHER = 64
_HEX = {c: ("0123456789abcdef", i) for i, c in enumerate("0123456789abcdef")}


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every value to replace, from left to right.

    A name is found behind a title, or where a common first name begins it; the
    same text's other mentions of it, whole or in part, are found too.  A long
    number is a card's only if its check digit is right.
    """
    found = []
    for m in _DETECT.finditer(text):
        kind = next(k for k in PATTERNS if m[k + "_"] is not None)
        part = kind if kind in _DETECT.groupindex and m[kind] is not None else kind + "_"
        if kind == "card" and not _is_card(m["card_"]):
            continue
        found.append((*m.span(part), "name" if kind == "person" else kind))
    names = {n for start, end, kind in found if kind == "name" for n in re.findall(_NAME, text[start:end])}
    if not names:
        return found
    known = "(?:" + "|".join(sorted({re.escape(w) for n in names for w in (n, n.upper())}, key=len, reverse=True)) + r")(?!\w)"
    mention, at, more = re.compile(rf"(?<!\w){known}(?: {_BEFORE}{known})*"), 0, []
    for start, end, _ in [*found, (len(text), len(text), "")]:
        more += [(*m.span(), "name") for m in mention.finditer(text, at, start)]
        at = end
    return sorted(found + more)


def _number(key: bytes, form: str, turn: int, half: int, side: int) -> int:
    """A keyed number below ``side``, a power of two, from all bits of ``half``."""
    bits = side.bit_length() - 1
    text = b"%d %d %s" % (turn, len(form), form.encode()) + half.to_bytes(half.bit_length() // 8 + 1, "little")
    return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=bits // 8 + 1).digest(), "little") % side


def permute(key: bytes, value: int, size: int, form: str) -> int:
    """A keyed permutation of the numbers below ``size`` in which none stays in place.

    A Feistel network over two halves is repeated until its result is below
    ``size``; turning the circle of results by one step moves every number.
    """
    if size < 2:
        return value
    side = 1
    while side * side < size:
        side *= 2

    def there(x: int) -> int:
        while True:
            a, b = divmod(x, side)
            for r in range(4):
                a, b = b, a ^ _number(key, form, r, b, side)
            if (x := a * side + b) < size:
                return x

    def back(x: int) -> int:
        while True:
            a, b = divmod(x, side)
            for r in reversed(range(4)):
                a, b = b ^ _number(key, form, r, a, side), a
            if (x := a * side + b) < size:
                return x

    return back((there(value) + 1) % size)


def _exchange(key: bytes, text: str, kind: str) -> str:
    """Another text of the same form.

    The letters and digits of up to ``TOGETHER`` characters are one number in a
    mixed base.  The parts of a longer text follow each other, and how one is
    exchanged depends on all before it.
    """
    places = _HEX if kind == "secret" and _HEX.keys() >= set(text) else _SOUND if kind == "name" else _PLACE
    out, before = [], b""
    for at in range(0, len(text), TOGETHER):
        part = text[at:at + TOGETHER]
        out.append(_exchange_part(key, part, kind + before.hex(), places))
        before = hashlib.blake2b(before + out[-1].encode(), digest_size=16).digest()
    return "".join(out)


def _exchange_part(key: bytes, text: str, kind: str, places: dict[str, tuple[str, int]]) -> str:
    value, size, form = 0, 1, []
    for c in text:
        alphabet, i = places.get(c, (c, 0))
        value, size = value * len(alphabet) + i, size * len(alphabet)
        form.append(alphabet[0] if len(alphabet) > 1 else c)
    value, out = permute(key, value, size, kind + "".join(form)), []
    for c in reversed(text):
        alphabet, _ = places.get(c, (c, 0))
        value, i = divmod(value, len(alphabet))
        out.append(alphabet[i])
    return "".join(reversed(out))


def _check_digit(digits: str) -> int:
    """The digit that makes a card number valid when put behind these."""
    return -sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _is_card(number: str) -> bool:
    digits = re.sub(r"\D", "", number)
    return int(digits[-1]) == _check_digit(digits[:-1])


def surrogate(key: bytes, kind: str, value: str) -> str:
    """What stands for ``value``."""
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        new = digits[0] + _exchange(key, digits[1:-1], kind)
        new += str((_check_digit(new) + int(digits[-1]) - _check_digit(digits[:-1])) % 10)
        rest = iter(new)
        return re.sub(r"\d", lambda _: next(rest), value)
    if kind == "ip":
        first, *others = map(int, value.split("."))
        number = permute(key, others[0] << 16 | others[1] << 8 | others[2], 1 << 24, kind)
        return f"{first}.{number >> 16}.{number >> 8 & 255}.{number & 255}"
    if kind == "email":
        name, _, end = value.rpartition(".")
        return f"{_exchange(key, name, kind)}.{end}"
    if kind == "name":
        return re.sub(r"[\w'’-]+", lambda part: part[0] if part[0] in PARTICLES else _name(key, part[0]), value)
    return _exchange(key, value, kind)


def _name(key: bytes, part: str) -> str:
    """Another name for one part of a name, the same for every way to write it in small and capital letters."""
    small = "".join(c.lower() if len(c.lower()) == 1 else c for c in part)
    if len(small) > 2 and small[-1] in "aа":
        new = _exchange(key, small[:-1], "name") + small[-1]
    else:
        new = _exchange(key, small, "name")
        while len(new) > 2 and new[-1] in "aа":  # these stand for names that end so themselves
            new = _exchange(key, new, "name")
    return "".join(n.upper() if c.isupper() and len(n.upper()) == 1 else n for c, n in zip(part, new))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs`` with the personal data in ``text`` replaced, and ``entities`` beside them.

    ``docs`` needs ``text``; other columns stay as they are, except that one
    named ``entities`` gives way.  ``entities`` tells ``start`` and ``end`` of
    each surrogate in the new text, and its ``kind``.  A null text stays null
    and has none.  Repeated rows get equal surrogates.  Whoever holds ``key``
    can undo the exchange of digits and letters, so it must stay secret.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    docs = docs.drop("entities")
    entities = StructType.fromDDL("entities array<struct<start:int,end:int,kind:string>>")
    return docs.mapInArrow(lambda batches: (_replace(b, secret) for b in blocks(batches, "text")),
                           StructType([*docs.schema.fields, *entities.fields]))


def _replace(batch: pa.RecordBatch, key: bytes) -> pa.RecordBatch:
    column = batch.column("text")
    some = pc.fill_null(pc.match_substring_regex(column, _HINT), False)
    texts, entities = column.filter(some).to_pylist(), []
    for i, text in enumerate(texts):
        parts, at, size, here = [], 0, 0, []
        for start, end, kind in find_entities(text):
            new = surrogate(key, kind, text[start:end])
            size += start - at
            here.append({"start": size, "end": size + len(new), "kind": kind})
            parts += [text[at:start], new]
            at, size = end, size + len(new)
        texts[i] = "".join([*parts, text[at:]])
        entities.append(here)
    rest = iter(entities)
    columns = {name: batch.column(name) for name in batch.schema.names}
    return pa.record_batch({**columns, "text": pc.replace_with_mask(column, some, pa.array(texts, column.type)),
                            "entities": pa.array([next(rest) if s else [] for s in some.to_pylist()], _ENTITIES)})


_ENTITIES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
