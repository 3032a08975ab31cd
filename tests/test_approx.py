"""Approximate distinct counts stay within 5% of the exact counts; row sets are exact."""

import pytest

from starweave.plans import queries as Q
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_customers_per_month_within_five_percent(spark, sf):
    d = data_dir(sf)
    got = {(r.year, r.month): r.customers for r in Q.approx_distinct_customers_per_month(spark, d).collect()}
    exact = dict(
        ((y, m), n)
        for y, m, n in duck(d).sql(
            "SELECT year(order_date), month(order_date), count(DISTINCT customer_id) FROM order_lines "
            "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_level_members_within_five_percent(spark, sf):
    d = data_dir(sf)
    got = {(r.hierarchy, r.level): r.members for r in Q.approx_level_member_counts(spark, d).collect()}
    exact = {(r.hierarchy, r.level): r.members for r in Q.level_member_counts(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
