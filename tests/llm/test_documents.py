"""Corpus steps over documents, against plain-Python versions on rows built here."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import jobs, language, mixing, near_duplicates, packing, pseudo_likelihood, surrogates, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, copies int"
ODD = [None, "", "   \n\t", "word", "two  words here", "!!! ... 123", "a" * 5000, "Straße naïve 漢字 привет " * 40, "é 🙂"]


def documents(spark, texts, source="s"):
    """Rows with two columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "en", source, 0, 9.0, 9) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words, stock="the of and to in is it on be at".split()):
    return " ".join(rng.choice(stock) + rng.choice(["", "ing", "er", "s"]) + rng.choice("abcdefghij") for _ in range(words))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(jobs.default_tokenizer())
    whole.encode_special_tokens = True
    return whole


def test_packing_keeps_every_token_once(spark, tokenizer):
    rng = random.Random(1)
    texts = ODD + ["It's done. <|endoftext|> " + prose(rng, rng.randrange(1, 900)) + ".\n" for _ in range(60)] + [prose(rng, 6000)]
    rows = packing.pack_documents(documents(spark, texts).union(documents(spark, texts[:5])), jobs.default_tokenizer()).collect()
    for doc, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r.start, r.length, bytes(r.tokens)) for r in rows if r.doc_id == doc)
        times = 2 if doc < 5 else 1
        assert b"".join(p[2] for p in pieces[::times]) == np.array(expected, "<u4").tobytes()
        assert all(r.doc_tokens == len(expected) for r in rows if r.doc_id == doc)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    padding = total = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
        total += at
        padding += 0 if at & (at - 1) == 0 else 1024 - at
    assert padding < 0.05 * total


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(50):
        price = np.where(rng.random(40) < 0.5, rng.integers(0, 6, 40), -1)
        price[[0, -1]] = 0
        price[::4] = np.maximum(price[::4], 0)  # some cut is always within reach
        cost = {0: 0}
        for j in np.flatnonzero(price >= 0)[1:]:
            cost[j] = price[j] + packing.SEQUENCE + min(c + (0 if (j - i) & (j - i - 1) == 0 else 16 - (j - i)) for i, c in cost.items() if j - i <= 16)
        cuts = packing.choose_cuts(price, 16)
        sizes = np.diff(cuts)
        assert sum(price[cuts[1:]]) + len(sizes) * packing.SEQUENCE + sum(0 if s & (s - 1) == 0 else 16 - s for s in sizes) == cost[39]


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randrange(1, 60)), "en", rng.choice(["a", "b", "c", None]), 0, 9.0, 9) for i in range(3000)]
    rows += [(5000, None, "en", "a", 0, 9.0, 9), (5001, "one", "en", "tiny", 0, 9.0, 9), (None, "x y", "en", "a", 0, 9.0, 9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes, total = {}, sum(r.size for r in found)
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    # The plain way: share by weight, then again what lies beyond three times a source.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, open_ = dict(zip(order, [5, 2, 1, 5, 2])), {}, set(order)
    while True:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    target |= {s: level * weight[s] for s in open_}
    for s in order:
        assert all(abs(r.target - target[s]) < 1e-6 * total for r in found if r.source == s)
        assert abs(sum(r.copies * r.size for r in found if r.source == s) - target[s]) <= 0.01 * target[s]
    assert max(r.copies for r in found) <= 3
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))


def test_mix_passes_over_a_document_too_long(spark):
    rows = [(2000 * k + i, "w " * (4000 if i == 0 else 3), "en", f"s{k}", 0, 9.0, 9) for k in range(10) for i in range(2000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(0.45, 1.55))
    sums = found.groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(sums) == 10 and all(abs(r.taken - r.target) <= 3 for r in sums)


def test_languages_of_mixed_texts(spark):
    # Invented languages, told apart by their syllables.
    rng = random.Random(3)
    speak = lambda stock, n: " ".join("".join(rng.choices(stock, k=3)) for _ in range(n))
    one, two, three = "ba da ga".split(), "osk ulf arn".split(), "бо ди ру".split()
    train = [(i, speak(s, 200), l, "s", 0, 9.0, 9) for i, (s, l) in enumerate([(one, "x1"), (two, "x2"), (three, "x3")] * 20)]
    model = language.fit_languages(spark.createDataFrame(train, SCHEMA))
    parts = speak(one, 60), speak(two, 90)
    texts = [" ".join(parts), speak(three, 30), *ODD]
    found = {r.doc_id: r for r in language.label_languages(documents(spark, texts), model, ["doc_id", "score"]).collect()}
    assert [(s.lang, texts[0][s.start:s.end]) for s in found[0].spans] == [("x1", parts[0]), ("x2", parts[1])]
    assert (found[0].lang_pred, found[1].lang_pred) == ("x2", "x3")
    for i, text in enumerate(texts):
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= found[i].score <= 1
    none = language.fit_languages(documents(spark, []))
    assert language.label_languages(documents(spark, ["abc"]), none).first().lang_pred == "und"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("node_docs", [4096, 12])
def test_near_copies_like_all_pairs(spark, node_docs):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        base = prose(rng, rng.randrange(20, 120)).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 40
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in linked:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), node_docs=node_docs).collect()}
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_one_link_into_a_large_group(spark):
    # 1500 copies of one text, each with a change of its own, and texts that are just like enough to only one of them.
    rng = random.Random(8)
    base = [f"{rng.choice('abcdefgh')}{i}" for i in range(600)]
    changed = lambda words, places: [f"new{rng.random()}" if i in places else w for i, w in enumerate(words)]
    group = [changed(base, {10 + i % 40}) for i in range(1500)]
    single = [changed(group[k], range(100, 440, 20)) for k in range(0, 1500, 50)]
    texts = [" ".join(words) for words in group + single]
    sets = [shingles(t) for t in texts]
    for k, one in enumerate(sets[1500:]):
        assert [i for i in range(1500) if 100 * len(one & sets[i]) >= 75 * len(one | sets[i])] == [50 * k]
    found = near_duplicates.near_duplicates(documents(spark, texts), node_docs=40).collect()
    assert {r.component_id for r in found} == {0}


def test_toxicity_learns_stems(spark):
    # Made-up insults with endings, in made-up prose.
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        words = prose(rng, 80).split()
        if toxic := i % 4 == 0:
            words[rng.randrange(80)] = "grumph" + rng.choice(["el", "ick", "ous", "y"])
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = documents(spark, texts + ODD + ["This is a grumphling of a day."])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id bigint, toxic int"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i] >= 0.7) == toxic for i, toxic in labels)
    assert all(found[i] < 0.7 for i in range(400, 400 + len(ODD))) and found[400 + len(ODD)] >= 0.7
    bare = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_toxicity(docs, bare).count() == docs.count()


def test_clauses_are_read_in_context():
    insult, target, negation, report = 1, 3, 4, 5
    kinds = lambda *words: [toxicity.KINDS[k] for k in toxicity.read_clause(list(enumerate(words)))]
    assert kinds(0, insult) == ["insult"]
    assert kinds(target, 0, insult) == ["aimed insult"]
    assert kinds(target, negation, insult) == ["negated insult"]
    assert kinds(report, target, insult) == ["reported insult"]


def test_surrogates(spark):
    # All personal data and credentials here are made up for the test.
    text = ("Mail ann.lee@corp.example.com or +1 (555) 010-9999, card 4539 1488 0343 6467, host 10.1.2.3. "
            "password=hunter22x Mr John Smith saw Ms Smith.")
    docs = documents(spark, [text, "Mr Smith: " + text, "version 3.0 of 2020-01-02, 1.2.3", *ODD])
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    new = rows[0].text
    for secret in ("ann.lee", "010-9999", "4539 1488", "10.1.2.3", "hunter22x", "John", "Smith"):
        assert secret not in new
    assert rows[1].text == "Mr " + re.search(r"Ms (\w+)", new)[1] + ": " + new
    assert [e.kind for e in rows[0].entities] == ["email", "phone", "card", "ip", "secret", "name", "name"]
    card = [int(c) for c in re.search(r"card ([\d ]+),", new)[1].replace(" ", "")]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) if i % 2 == 0 else d for i, d in enumerate(card)) % 10 == 0
    assert [rows[i + 3].text for i in range(len(ODD))] == ODD and rows[2].text == docs.collect()[2].text
    assert sorted(surrogates.permute(b"k", i, 1000, "f") for i in range(1000)) == list(range(1000))


def test_long_secrets_are_exchanged_throughout():
    """Secrets made up for the test."""
    rng = random.Random(3)
    for size in (20, 63, 64, 65, 120, 300, 8000, 100_000):
        value = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(size))
        new, other = surrogates.surrogate(b"k", "secret", value), surrogates.surrogate(b"k", "secret", value[:-1] + ("a" if value[-1] != "a" else "b"))
        assert len(new) == size and new != other
        same = [a == b for a, b in zip(value, new)]
        assert sum(same) < size * 0.15 + 5 and not any(all(same[i:i + 12]) for i in range(0, size - 12, 3))
    url = surrogates.find_entities("see http://a.example/?token=" + "x1" * 50_000)
    assert [(b - a, kind) for a, b, kind in url] == [(100_000, "secret")]


def test_numbers_that_are_no_cards_stay():
    """ISBNs, times and ids; the last number has a right check digit."""
    texts = ["ISBN 9783161484101", "at 1700000000123", "id 9807915762804490", "card 4539 1488 0343 6467"]
    assert [[kind for *_, kind in surrogates.find_entities(text)] for text in texts] == [[], [], [], ["card"]]


def test_names_without_titles():
    """People made up for the test."""
    found = lambda text: [text[a:b] for a, b, _ in surrogates.find_entities(text)]
    assert found("Anna Weber called John A. Smith. Weber paid.") == ["Anna Weber", "John A. Smith", "Weber"]
    assert found("Anna called. Mark The day. Public License, The The") == []
    assert surrogates.surrogate(b"k", "name", "Anna Weber") != surrogates.surrogate(b"k", "name", "Anna Meyer")


def test_full_names_have_surrogates_of_their_own():
    # Made-up people who share a family name.
    rng = random.Random(9)
    names = {"".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(2)).capitalize() for _ in range(3000)}
    new = {surrogates.surrogate(b"k", "name", f"{n} Weber") for n in names}
    assert len(new) == len(names) and len({n.split()[1] for n in new}) == 1
    assert not new & {f"{n} Weber" for n in names}
    assert surrogates.surrogate(b"k", "name", "ANNA WEBER") == surrogates.surrogate(b"k", "name", "Anna Weber").upper()


def test_later_mentions_of_a_name():
    # Made-up people.
    new = lambda name: surrogates.surrogate(b"k", "name", name)
    for text, names in [
            ("Mr John Smith called. John Smith paid, and Smith's wife too. The SMITH case.", ["John Smith", "John Smith", "Smith", "SMITH"]),
            ("Mr John Paul Jones came. In May Jones left.", ["John Paul Jones", "Jones"]),
            ("Mr J. Smith and Dr J.R. van der Berg met. Mr John A Smithson did not.", ["J. Smith", "J.R. van der Berg", "John A Smithson"]),
            ("Then Mr Smith I think. Before, Mr Smith The company", ["Smith", "Smith"]),
            ("Smith wrote to Mr Smith.", ["Smith", "Smith"])]:
        assert [text[a:b] for a, b, _ in surrogates.find_entities(text)] == names
    assert new("John Smith").split() == [new("John"), new("Smith")] and " van der " in new("J.R. van der Berg")


def test_titles_do_not_change_a_name(spark):
    # A made-up person.
    texts = ["Dr Anna Weber", "Frau Anna Weber"]
    one, two = (r.text.split(" ", 1)[1] for r in surrogates.replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect())
    assert one == two != "Anna Weber"


def test_likely_words_score_higher(spark):
    rng = random.Random(6)
    cycle = "red green blue black white".split()
    texts = [" ".join(cycle[(i + k) % 5] for k in range(200)) for i in range(300)]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    rows = {r.doc_id: r for r in pseudo_likelihood.score_documents(documents(spark, [*texts, " ".join(shuffled), *ODD]).repartition(2)).collect()}
    assert rows[0].per_token > rows[300].per_token + 1
    assert (rows[301].tokens, rows[301].log_probability, rows[301].per_token) == (0, 0, None)


def test_every_word_is_learned_from(monkeypatch):
    learned = []
    monkeypatch.setattr(pseudo_likelihood.Network, "learn", lambda self, classes, doc, begin, end: learned.extend(classes[begin:end]))
    ranks = np.arange(5334, dtype=np.uint16)
    batch = pa.record_batch({"ranks": [part.tobytes() for part in np.split(ranks, [5000, 5001, 5001])]})
    weights = pseudo_likelihood.Network.start(np.full(pseudo_likelihood.CLASSES, 1 / pseudo_likelihood.CLASSES))
    list(pseudo_likelihood._train(iter([batch]), np.arange(5334) % 256, weights))
    assert learned == (ranks % 256).tolist()


def plain_prediction(weights, classes, at):
    """The logarithm of the probability of one word's class, by one sum after another."""
    network = pseudo_likelihood.Network(weights.astype(float))
    hidden = network.shift[:, 0].copy()
    for k, step in enumerate((-2, -1, 1, 2)):
        near = classes[at + step] if 0 <= at + step < len(classes) else 256
        hidden += network.inputs[:, near] * network.places[k, :, 0]
    hidden, (group, member) = np.tanh(hidden), divmod(classes[at], 16)
    groups, members = network.groups @ hidden + network.group_bias[:, 0], network.members[group] @ hidden + network.member_bias[group, :, 0]
    return groups[group] - math.log(np.exp(groups).sum()) + members[member] - math.log(np.exp(members).sum())


def test_scores_like_word_by_word(spark, monkeypatch):
    """All but ten words are rare, so that their counts come from the whole corpus."""
    monkeypatch.setattr(pseudo_likelihood, "KNOWN", 10)
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz"[:rng.randint(1, 26)]) for _ in range(rng.randint(0, 30))) for _ in range(60)] + [None, "A b", "a"]
    rows = spark.createDataFrame([(i % 50, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    counts = rows.select("text").mapInArrow(pseudo_likelihood._count, "word bigint, count bigint").groupBy("word").agg({"count": "sum"}).toDF("word", "count")
    known = pseudo_likelihood.known_words(counts)
    ranked = rows.mapInArrow(lambda batches: pseudo_likelihood._rank(batches, known), "row bigint, doc_id bigint, ranks binary, rare binary")
    words, frequencies = pseudo_likelihood.learn_classes(ranked, counts, known)
    weights = pseudo_likelihood.train(ranked, words, frequencies)
    sizes = Counter(w for t in texts for w in (t or "").lower().split())
    ranks = {w: int(words.look_up(pseudo_likelihood._words(pa.array([w]))[0])[0]) for w in sizes}
    totals = Counter()
    for word, n in sizes.items():
        totals[words.classes[ranks[word]]] += n
    want = []
    for i, text in enumerate(texts):
        own = (text or "").lower().split()
        classes = [int(words.classes[ranks[w]]) for w in own]
        score = sum(plain_prediction(weights, classes, k) + math.log(sizes[w] / totals[classes[k]]) for k, w in enumerate(own))
        want.append((i % 50, len(own), pytest.approx(score, abs=1e-3)))
    got = [(r.doc_id, r.tokens, r.log_probability) for r in pseudo_likelihood.score_with(ranked, counts, words, weights).collect()]
    assert sorted(got) == sorted(want, key=lambda w: (w[0], w[1], w[2].expected))
    assert sorted(ranks.values())[-1] == 10 and len({c for c in words.classes}) > 5


def test_slope_is_that_of_the_mean_loss():
    rng = np.random.default_rng(5)
    classes, doc = rng.integers(0, 256, 40), np.arange(40) // 9
    weights = pseudo_likelihood.Network.start(np.full(256, 1 / 256))
    weights += rng.normal(0, 0.2, weights.size).astype(np.float32)
    network = pseudo_likelihood.Network(weights)
    network.predict(classes, doc, 3, 35, learn=True)
    slope = network.slope.weights.astype(float)
    for way in (slope, rng.normal(size=weights.size) * 0.01):
        up, down = (pseudo_likelihood.Network((weights + sign * way).astype(np.float32)).predict(classes, doc, 3, 35).mean() for sign in (0.1, -0.1))
        assert (down - up) / 0.2 == pytest.approx(slope @ way, rel=0.02, abs=1e-4)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert packing.pack_documents(none, jobs.default_tokenizer()).isEmpty()
    assert mixing.mix_sources(none).isEmpty()
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert surrogates.replace_personal_data(none, "key").isEmpty()
    assert pseudo_likelihood.score_documents(none).isEmpty()


def test_checksum_of_token_bytes(spark, sf0001):
    row = jobs.packed_sequences(spark, sf0001).filter("start = 0 and length = doc_tokens").first()
    from tokenizers import Tokenizer
    text = spark.read.parquet(f"{sf0001}/documents.parquet").filter(f"doc_id = {row.doc_id}").first().text
    ids = [*Tokenizer.from_file(jobs.default_tokenizer()).encode(text, add_special_tokens=False).ids, 0]
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
