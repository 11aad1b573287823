"""A price holds from its day on, whatever the order of the list and the case of its types."""

from __future__ import annotations

from datetime import date

import pytest

from strata.plans.prices import PRICE_LIST_SCHEMA, AmbiguousPriceError, list_prices


def test_prices_take_effect_on_their_day(spark):
    days = [("adult", date(2025, 12, 31)), ("adult", date(2026, 1, 1)), ("gold", date(2026, 1, 1)), (None, date(2026, 1, 1)), ("adult", None), ("youth", date(1999, 1, 1))]
    rows = spark.createDataFrame([(i, *day) for i, day in enumerate(days)], "membership_id long, membership_type string, start_date date")
    prices = [("ADULT", date(2026, 1, 1), 20), ("adult", date(2000, 1, 1), 10), ("other", date(2000, 1, 1), 5), ("youth", date(2000, 1, 1), 7)]

    def priced(prices):
        found = list_prices(rows, spark.createDataFrame(prices, PRICE_LIST_SCHEMA)).orderBy("membership_id").collect()
        return [r["list_price_nok"] for r in found]

    assert priced(prices) == priced(prices[::-1]) == [10, 20, 5, 5, None, None]
    assert priced([p for p in prices if p[0] != "other"]) == [10, 20, None, None, None, None]
    with pytest.raises(AmbiguousPriceError):
        priced([*prices, ("Adult", date(2026, 1, 1), 21)])
