"""Cells that explain a change: the fewest, as found by trying every choice of cells."""

from decimal import Decimal
from itertools import combinations

import pytest

from lapsewatch.operators.drivers import risk_change_drivers

CELLS = ("c_mktsegment string, c_nationkey int, churn_risk_tier string, o_orderstatus string, "
         "revenue_a decimal(38,2), revenue_b decimal(38,2)")


def cells(spark, changes):
    """Made-up cells, one per nation, with revenue 100 before and the given change."""
    rows = [(None if i == 0 else "BUILDING", i, "LOW", "F", Decimal(100), Decimal(100) + Decimal(c)) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, CELLS)


@pytest.mark.parametrize("changes", [[50, -20, 30, 30, 1], [-50, -50, 10, -5, -5], [40, 40, 20], [80, 20], [-1, -1, -1, -1, -1]])
def test_no_fewer_cells_would_do(spark, changes):
    found = risk_change_drivers(cells(spark, changes)).filter("attributes = 'nation'").orderBy("cell_no").collect()
    total = sum(changes)

    def enough(chosen):
        return sum(chosen) / total >= 0.8 - 1e-12

    fewest = next(n for n in range(1, len(changes) + 1) if any(map(enough, combinations(changes, n))))
    assert len(found) == fewest and enough([float(r.change) for r in found])
    assert [r.c_nationkey for r in found] == sorted(range(len(changes)), key=lambda i: (-changes[i] / total, i))[:fewest]
    assert [r.cell_no for r in found] == list(range(1, fewest + 1))


def test_no_change_and_no_cells(spark):
    assert risk_change_drivers(cells(spark, [5, -5])).count() == 0
    assert risk_change_drivers(cells(spark, [])).count() == 0


def test_all_fifteen_sets_are_split(spark):
    found = risk_change_drivers(cells(spark, [7, 1])).collect()
    assert len({r.attributes for r in found}) == 15
    assert [(r.c_mktsegment, r.change) for r in found if r.attributes == "segment"] == [(None, 7)]
