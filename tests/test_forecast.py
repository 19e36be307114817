"""Forecasts and models judged on held-out data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kilang import jobs
from kilang.plans import forecast


def test_demand_forecast_beats_recent_average_on_held_out_quarter(spark, sf001):
    clean = jobs.after_sales_clean(spark, sf001)
    bt = forecast.demand_backtest(clean).cache()
    err = bt.agg(F.sum(F.abs(F.col("forecast_services") - F.col("actual_services")))).first()[0]
    actual = bt.agg(F.sum("actual_services")).first()[0]
    months = sorted(r[0] for r in bt.select("periode").distinct().collect())
    assert len(months) == forecast.HORIZON_MONTHS
    # Baseline: each series' average over the twelve months before the held-out quarter.
    first_held = dt.date.fromisoformat(months[0] + "-01")
    demand = forecast.monthly_demand(clean)
    history = demand.filter(
        (F.col("month") < F.lit(first_held)) & (F.col("month") >= F.add_months(F.lit(first_held), -12))
    )
    base = history.groupBy("model", "service_type").agg((F.sum("services") / 12).alias("base"))
    judged = bt.join(base, [bt[k].eqNullSafe(base[k]) for k in ("model", "service_type")], "left")
    base_err = judged.agg(F.sum(F.abs(F.coalesce(F.col("base"), F.lit(0.0)) - F.col("actual_services")))).first()[0]
    assert err / actual < 0.5
    assert err < base_err
    assert bt.filter(F.col("forecast_services") < 0).count() == 0


def test_demand_forecast_covers_next_quarter(spark, sf001):
    out = jobs.Sources(spark, sf001).after_sales_clean()
    fc = forecast.service_demand_forecast(out)
    periods = sorted(r[0] for r in fc.select("periode").distinct().collect())
    assert periods == ["2026-07", "2026-08", "2026-09"]
    per_series = fc.groupBy("model", "service_type").count().select("count").distinct().collect()
    assert [r[0] for r in per_series] == [3]


def test_priority_model_beats_majority_class_on_held_out_year(spark, sf001):
    accuracy, majority = forecast.priority_holdout(jobs.after_sales_clean(spark, sf001))
    assert accuracy > majority


def test_return_model_ranks_held_out_vehicles(spark, sf001):
    sales = jobs.sales_clean(spark, sf001)
    services = jobs.after_sales_clean(spark, sf001)
    scored, auc = forecast.vehicle_return_model(sales, services)
    assert auc > 0.7
    assert scored.filter((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0


def test_return_model_takes_data_that_end_on_a_leap_day(spark):
    # Made-up vehicles: every second one comes for service each June, one on the last day.
    sold = [(f"V{i}", "MARLO", dt.date(2020, 1, 1), Decimal(100 + i)) for i in range(10)]
    sales = spark.createDataFrame(sold, "vin string, model string, invoice_date date, price_amount decimal(20,0)")
    visits = [(f"V{i}", dt.date(year, 6, 1)) for i in range(0, 10, 2) for year in (2021, 2022, 2023)]
    services = spark.createDataFrame([*visits, ("V0", dt.date(2024, 2, 29))], "vin string, service_date date")
    scored, auc = forecast.vehicle_return_model(sales, services)
    assert auc == 1.0
    assert {r["vin"]: r["predicted_return"] for r in scored.collect()} == {f"V{i}": 1 - i % 2 for i in range(10)}
