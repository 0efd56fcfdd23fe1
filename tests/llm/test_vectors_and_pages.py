"""Embedding and archive steps, against brute force and exact round trips."""

import hashlib
import math

import numpy as np
import zstandard

from lapsewatch.llm.archives import read_archives, write_archives
from lapsewatch.llm.components import components
from lapsewatch.llm.near_vectors import near_vectors
from lapsewatch.llm.top_products import top_products

VECTORS = "vec_id bigint, embedding array<double>, label int, id bigint, links bigint"


def vectors(spark, rows):
    """Rows with two columns whose names clash with columns used inside."""
    return spark.createDataFrame([(i, v, 0, 1, 1) for i, v in rows], VECTORS)


def sample(seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(size=16) * (0.22 if i % 3 else 1.5)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    return rows, [(400, None), (401, []), (402, [0.0] * 16), (403, [math.nan] * 16), (404, [1.0, None] * 8), (405, [math.inf] * 16)]


def test_near_vectors_like_all_pairs(spark):
    rows, unusable = sample(1)
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _ in rows])
    group = ids.copy()
    for _ in ids:
        group = np.array([min(group[i], group[linked[i]].min(initial=10 ** 9)) for i in range(len(ids))])
    found = {r.vec_id: r for r in near_vectors(vectors(spark, rows + unusable), tile=64).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in ids] == list(zip(linked.sum(1), group))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in unusable)
    assert near_vectors(vectors(spark, [])).isEmpty()


def test_top_products_like_full_sort(spark):
    rows, unusable = sample(2)
    rows = [(i, [c if k % 4 == i % 4 or i % 2 else 0.0 for k, c in enumerate(v)]) for i, v in rows]
    table = vectors(spark, rows + [r for r in unusable if r[0] != 402])
    found = top_products(table, table.filter("vec_id % 20 = 0"), k=7, query_block=5, candidate_block=50).collect()
    weights = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for i in range(0, 320, 20):
        scores = weights @ weights[i]
        best = sorted((-s, j) for j, s in enumerate(scores.tolist()) if j != i)[:7]
        expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert top_products(vectors(spark, []), vectors(spark, [])).isEmpty()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a bigint, b bigint")
    assert dict(map(tuple, components(edges).collect())) == dict.fromkeys(range(201), 0) | {500: 500, 501: 500}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>ünï 漢字</p>" * 20
    pages = [(1, "http://a.example/ b\r\nc", "<html>1</html>"), (2, None, None), (3, "u", ""), (9, "u", long), (4, "u", long), (5, "u", long),
             (6, "u", "<html>1</html>"), (7, "u", "x" * 3_000_000), (7, "u", "x" * 3_000_000), (None, "u", "gone")]
    table = spark.createDataFrame([(*p, "clash", 0) for p in pages], "page_id bigint, url string, html string, digest string, frame int").repartition(2)
    index = write_archives(table, f"file://{tmp_path}/out", frame=1000)
    rows = sorted(read_archives(index).collect(), key=lambda r: r.page_id)
    assert [r.page_id for r in rows] == [1, 2, 3, 4, 5, 6, 7, 7, 9]
    for r in rows:
        html = next(h for i, _, h in pages if i == r.page_id) or ""
        copy = r.page_id in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", 4) if copy else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        assert r.payload is None if copy else bytes(r.payload) == html.encode()
    for path in (tmp_path / "out").glob("*.warc.zst"):
        with open(path, "rb") as file:  # any Zstandard reader can read the whole
            assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().startswith(b"WARC/1.1")
    only = read_archives(index.filter("page_id = 5")).collect()
    assert [r.page_id for r in only] == [5]
    assert read_archives(write_archives(table.limit(0), f"file://{tmp_path}/none")).isEmpty()
