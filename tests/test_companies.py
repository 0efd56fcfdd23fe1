"""Company groups against comparing every pair of names."""

import random

from lapsewatch import jobs
from lapsewatch.operators.companies import company_groups


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows):
    clean = {key: ((name or "").strip(" \t\n\r\f\v").upper(), nation) for key, name, nation in rows}
    group = {key: key for key in clean}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(clean)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            (x, n), (y, m) = clean[a], clean[b]
            if x and y and n is not None and n == m and (x == y or min(len(x), len(y)) >= 5 and one_apart(x, y)):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    tops = [top(key) for key in keys]
    return [(key, company, tops.count(company)) for key, company in zip(keys, tops)]


def found(df):
    return sorted(map(tuple, df.collect()))


def test_like_comparing_all_pairs(spark):
    """Names made up for the test."""
    rng = random.Random(4)
    stems = ["Müller & Co", "ACME Ltd", "abcd", "abcde", "Łódź 🙂 GmbH", "aaaaaa"]
    rows = [(1000, None, 1), (1001, "", 1), (1002, "  ", 1), (1003, "ACME Ltd", None), (1004, "ACME Ltd", None)]
    for key in range(260):
        name = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            at = rng.randrange(len(name))
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y", "é"])
        rows.append((key * 7 % 260, rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str.lower])("".join(name)), rng.choice([1, 1, 2])))
    chain = "abcdefghijklmnopqrst"  # each name is one character from the next, the ends are far apart
    rows += [(2000 + i, chain[:20 - i] + "z" * i, 3) for i in range(20)]
    accounts = spark.createDataFrame(rows, "c_custkey bigint, c_name string, c_nationkey int").repartition(4)
    assert found(company_groups(accounts)) == expected(rows)
    assert company_groups(accounts.limit(0)).isEmpty()


def test_accounts_of_the_smallest_data(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/accounts.parquet").select("c_custkey", "c_name", "c_nationkey").collect()]
    assert found(jobs.company_groups(spark, sf0001)) == expected(rows)
