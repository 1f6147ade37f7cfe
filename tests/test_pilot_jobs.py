"""Pilot take-up and unlocated top-ups on small tables with known results."""

from datetime import date

import pytest
from towerlens.plans.recharge import unlocated_topups

MONTH = "2026-12-01", "2026-12-31"
FIFTH, SIXTH, BEFORE = date(2026, 12, 5), date(2026, 12, 6), date(2026, 11, 30)


@pytest.fixture(scope="module")
def seen(spark):
    """Member m has a repeated row at a cell of two sites on the fifth, and is at a cell without a site on the sixth."""
    return spark.createDataFrame([("m", FIFTH, "1", "1"), ("m", FIFTH, "1", "1"), ("m", SIXTH, "9", "9")],
                                 "subscriber_id string, event_date date, lac string, ci string")


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([(FIFTH, "1", "1", "s1"), (SIXTH, "1", "1", "s1"), (FIFTH, "1", "1", "s2"), (FIFTH, "9", "9", "null")],
                                 "event_date date, lac string, ci string, site_id string")


@pytest.fixture(scope="module")
def members(spark):
    return spark.createDataFrame([("m",), ("m",)], "subscriber_id string")


def test_unlocated_topups(spark, seen, cells):
    topups = spark.createDataFrame([("m", FIFTH, FIFTH), ("m", FIFTH, FIFTH), ("x", FIFTH, FIFTH), ("m", SIXTH, SIXTH)],
                                   "subscriber_id string, event_date date, trx_date date")
    found = {tuple(r) for r in unlocated_topups(topups, seen, cells, *MONTH).collect()}
    assert found == {(FIFTH, 3, 1, 0), (SIXTH, 1, 0, 1)}
