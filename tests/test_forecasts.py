"""Year-end forecasts on made-up lines, and their accuracy on a whole ledger."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import forecasts
from ledgerlens.plans.context import ledger, stored
from ledgerlens.schema import LEDGER_SCHEMA

D = dt.date


def _forecast(spark, as_of, *lines):
    payments = spark.createDataFrame([(d, b, "x", None, "1", a) for d, b, a in lines], LEDGER_SCHEMA)
    found = forecasts.year_end_forecast(forecasts.spending_to_date(payments, as_of), as_of)
    return {r.buyer: (r.spent, round(r.forecast, 6)) for r in found.collect()}


def test_steady_rest_of_the_year_is_learned(spark):
    lines = [(D(y, 3, 1), "A", str(10 * y)) for y in range(2019, 2025)] + [(D(y, 12, 24), "A", "500") for y in range(2019, 2025)]
    lines += [(D(2024, 2, 2), "new", "91"), (D(2023, 12, 31), "quiet", "7"), (D(2022, 1, 1), "gone", "7"), (None, "A", "7"), (D(2024, 1, 1), None, "7")]
    assert _forecast(spark, D(2024, 3, 31), *lines) == {"A": (20240.0, 20740.0), "new": (91.0, 366.0), "quiet": (0.0, 7.0)}
    assert _forecast(spark, D(2024, 12, 31), *lines)["A"] == (20740.0, 20740.0)
    assert _forecast(spark, D(2020, 2, 29)) == {}


def test_errors_are_close_to_the_better_plain_rule(spark, sf001):
    as_of = D(2026, 9, 15)
    to_date = stored(forecasts.spending_to_date(ledger(spark, sf001), as_of, forecasts.LEARNED_YEARS + 4), "to-date")
    report = forecasts.past_errors(to_date, as_of).toPandas().set_index("year").sum()
    assert report["error"] <= 1.05 * min(report["error_of_last_year_again"], report["error_of_same_pace"])
