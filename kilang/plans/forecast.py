"""Forecasts and predictive models over the service history.

* Demand: monthly service counts per model and service code, forecast for the next quarter.
  Counts are aggregated in Spark; each (model, code) series, a few dozen months long, is
  fitted in one ``applyInPandas`` task with a trend-plus-season least-squares model.
* Priority: next year's service priority of each vehicle from its past yearly counts, with
  an MLlib multinomial logistic regression trained on earlier year pairs.
* Return: whether a vehicle comes back for service within a year of a cut-off, from its sale
  and service history, with MLlib logistic regression; the model is scored on a later,
  held-out cut-off before it is applied to the latest one.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilang.functions.bands import price_class, service_priority
from kilang.functions.text import fold
from kilang.plans import views
from kilang.sources.tables import read_table, stored

HORIZON_MONTHS = 3
SEASON_MIN_MONTHS = 24
FIT_MONTHS = 24
RETURN_DAYS = 365

DEMAND_SCHEMA = "model string, service_type string, periode string, forecast_services double"


def monthly_demand(after_sales_clean: DataFrame) -> DataFrame:
    """Services per month, model (ignoring case and accents) and service code."""
    rows = after_sales_clean.filter(F.col("service_date").isNotNull() & F.col("model").isNotNull())
    exact = rows.groupBy(F.trunc("service_date", "month").alias("month"), "model", "service_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    canonical = exact.withColumn("model", F.min("model").over(Window.partitionBy(fold("model"))))
    return canonical.groupBy("month", "model", "service_type").agg(F.sum("n").cast("double").alias("services"))


def _fit_series(pdf: pd.DataFrame, last_month: pd.Timestamp, horizon: int) -> pd.DataFrame:
    """Exponential trend with month-of-year effects, fitted on log counts of recent months.

    Service volume grows with the number of vehicles on the road, so the trend is fitted on
    ``log(1 + count)`` over the last ``FIT_MONTHS`` months; a short series falls back to the
    mean of its last six months.
    """
    pdf = pdf.sort_values("month")
    months = pd.period_range(pd.Period(pdf["month"].min(), "M"), pd.Period(last_month, "M"), freq="M")
    counts = pdf.assign(p=pdf["month"].map(lambda d: pd.Period(d, "M"))).set_index("p")["services"]
    y = counts.reindex(months, fill_value=0.0).to_numpy(dtype=float)
    months, y = months[-FIT_MONTHS:], y[-FIT_MONTHS:]
    t = np.arange(len(y), dtype=float)
    future_p = pd.period_range(months[-1] + 1, periods=horizon, freq="M")
    future_t = np.arange(len(y), len(y) + horizon, dtype=float)
    if len(y) >= SEASON_MIN_MONTHS:
        def design(tt, pp):
            season = np.zeros((len(tt), 12))
            season[np.arange(len(tt)), [p.month - 1 for p in pp]] = 1.0
            return np.column_stack([tt, season])

        coef, *_ = np.linalg.lstsq(design(t, months), np.log1p(y), rcond=None)
        pred = np.expm1(design(future_t, future_p) @ coef)
    else:
        pred = np.full(horizon, y[-6:].mean())
    return pd.DataFrame(
        {
            "model": pdf["model"].iloc[0],
            "service_type": pdf["service_type"].iloc[0],
            "periode": [p.strftime("%Y-%m") for p in future_p],
            "forecast_services": np.clip(pred, 0.0, None),
        }
    )


def service_demand_forecast(
    after_sales_clean: DataFrame, horizon: int = HORIZON_MONTHS, last_month: dt.date | None = None
) -> DataFrame:
    """Forecast services per model and service code for the ``horizon`` months after the data.

    One row per (model, service_type, future month). Series are independent, so Spark
    spreads them over tasks; each series holds one row per month, never raw services.
    ``last_month`` (first day of a month) fits on the months up to it; by default the last
    month with data.
    """
    demand = monthly_demand(after_sales_clean)
    if last_month is not None:
        demand = demand.filter(F.col("month") <= F.lit(last_month))
    last = last_month or demand.agg(F.max("month")).first()[0]
    if last is None:
        return demand.sparkSession.createDataFrame([], DEMAND_SCHEMA)
    last_ts = pd.Timestamp(last)
    return demand.groupBy("model", "service_type").applyInPandas(
        lambda pdf: _fit_series(pdf, last_ts, horizon), schema=DEMAND_SCHEMA
    )


def demand_backtest(after_sales_clean: DataFrame, holdout: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast the last ``holdout`` months of data from the months before them.

    Returns (model, service_type, periode, forecast_services, actual_services) for every
    series and held-out month, actual being 0 where the series had no service.
    """
    demand = monthly_demand(after_sales_clean)
    end = demand.agg(F.max("month")).first()[0]
    cutoff = (pd.Timestamp(end) - pd.DateOffset(months=holdout)).date()
    forecast = service_demand_forecast(after_sales_clean, holdout, cutoff)
    actual = demand.filter(F.col("month") > F.lit(cutoff)).select(
        F.col("model").alias("a_model"), F.col("service_type").alias("a_type"),
        F.date_format("month", "yyyy-MM").alias("a_periode"), F.col("services").alias("actual_services"),
    )
    cond = (
        F.col("model").eqNullSafe(F.col("a_model"))
        & F.col("service_type").eqNullSafe(F.col("a_type"))
        & (F.col("periode") == F.col("a_periode"))
    )
    joined = forecast.join(actual, cond, "full")
    return joined.select(
        F.coalesce("model", "a_model").alias("model"),
        F.coalesce("service_type", "a_type").alias("service_type"),
        F.coalesce("periode", "a_periode").alias("periode"),
        F.coalesce("forecast_services", F.lit(0.0)).alias("forecast_services"),
        F.coalesce("actual_services", F.lit(0.0)).alias("actual_services"),
    )


def yearly_counts(after_sales_clean: DataFrame) -> tuple[DataFrame, int]:
    """Services per vehicle and complete calendar year, and the last complete year.

    A year the data stops inside (it ends before December) would look like a quiet year,
    so it is left out of both features and labels. Training reads the counts many times, so they
    are written once.
    """
    rows = after_sales_clean.filter(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
    rows = stored(rows.groupBy("vin", "service_date").agg(F.count(F.lit(1)).alias("n")), "service-days")
    end = rows.agg(F.max("service_date")).first()[0]
    last_full = end.year if end.month == 12 and end.day == 31 else end.year - 1
    counts = rows.filter(F.year("service_date") <= last_full).groupBy("vin", F.year("service_date").alias("year")).agg(
        F.sum("n").alias("n")
    )
    return stored(counts, "yearly-services"), last_full


def priority_features(counts: DataFrame, years: DataFrame) -> DataFrame:
    """Features of each (vin, year) from the counts of that year and the two before it.

    ``years`` lists the (vin, year) pairs to describe; missing years count as zero.
    """
    c = counts.alias("c")
    joined = years.alias("y").join(
        c, (F.col("c.vin") == F.col("y.vin")) & F.col("c.year").between(F.col("y.year") - 2, F.col("y.year")), "left"
    )
    lag = F.col("y.year") - F.col("c.year")
    return joined.groupBy(F.col("y.vin").alias("vin"), F.col("y.year").alias("year")).agg(
        F.coalesce(F.sum(F.when(lag == 0, F.col("c.n"))), F.lit(0)).cast("double").alias("n0"),
        F.coalesce(F.sum(F.when(lag == 1, F.col("c.n"))), F.lit(0)).cast("double").alias("n1"),
        F.coalesce(F.sum(F.when(lag == 2, F.col("c.n"))), F.lit(0)).cast("double").alias("n2"),
    )


PRIORITY_FEATURES = ["n0", "n1", "n2"]


def _priority_training(counts: DataFrame, last_year: int) -> tuple[DataFrame, DataFrame]:
    """Features of every vehicle year up to ``last_year`` and the labelled pairs before it."""
    first_years = counts.groupBy("vin").agg(F.min("year").alias("first"))
    spans = first_years.filter(F.col("first") <= last_year).select(
        "vin", F.explode(F.sequence("first", F.lit(last_year))).alias("year")
    )
    feats = stored(priority_features(counts, spans), "priority-features")
    nxt = counts.select("vin", (F.col("year") - 1).alias("year"), F.col("n").alias("next_n"))
    train = feats.filter(F.col("year") < last_year).join(nxt, ["vin", "year"], "left").select(
        *feats.columns, service_priority(F.coalesce(F.col("next_n"), F.lit(0))).alias("label_text")
    )
    return feats, stored(train, "priority-training")


def _priority_model(train: DataFrame):
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc").setHandleInvalid("keep"),
            VectorAssembler(inputCols=PRIORITY_FEATURES, outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def _score_priorities(model, feats: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(feats.withColumn("label_text", F.lit(labels[0])))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "vin",
        (F.col("year") + 1).cast("string").alias("periode"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("priority"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def service_priority_forecast(after_sales_clean: DataFrame) -> DataFrame:
    """Predicted priority of each vehicle for the year after its data, from past yearly counts.

    Training pairs are (features of year Y, priority of year Y+1) over complete calendar
    years; predictions use the features of the last complete year.
    Output: vin, periode (the predicted year), predicted priority, its probability.
    """
    counts, last_year = yearly_counts(after_sales_clean)
    feats, train = _priority_training(counts, last_year)
    model = _priority_model(train)
    return _score_priorities(model, feats.filter(F.col("year") == last_year))


def priority_holdout(after_sales_clean: DataFrame) -> tuple[float, float]:
    """Accuracy on the last complete year when trained on the years before it, and that of
    always predicting the most frequent class, for comparison."""
    counts, last_year = yearly_counts(after_sales_clean)
    feats, train = _priority_training(counts, last_year - 1)
    model = _priority_model(train)
    predicted = _score_priorities(model, feats.filter(F.col("year") == last_year - 1))
    actual = counts.filter(F.col("year") == last_year).select("vin", service_priority("n").alias("actual"))
    judged = predicted.join(actual, "vin", "left").select(
        "priority", F.coalesce("actual", F.lit("LOW")).alias("actual")
    )
    row = judged.agg(
        F.avg((F.col("priority") == F.col("actual")).cast("double")).alias("acc"),
    ).first()
    majority = judged.groupBy("actual").count().orderBy(F.desc("count")).first()["count"] / judged.count()
    return row["acc"], majority


def return_features(sales_clean: DataFrame, after_sales_clean: DataFrame, cutoff) -> DataFrame:
    """Per vehicle sold before ``cutoff``: history features and whether it returns within a year.

    The label is observed only when a year of data follows the cut-off.
    """
    cut = F.lit(cutoff).cast("date")
    sold = sales_clean.filter(F.col("vin").isNotNull() & (F.col("invoice_date") < cut)).groupBy("vin").agg(
        F.max("invoice_date").alias("last_sale"),
        F.max("price_amount").alias("price"),
        F.min("model").alias("model"),
    )
    svc = after_sales_clean.filter(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
    before = svc.filter(F.col("service_date") < cut).groupBy("vin").agg(
        F.count(F.lit(1)).alias("services"),
        F.count(F.when(F.col("service_date") >= F.date_sub(cut, RETURN_DAYS), 1)).alias("services_last_year"),
        F.max("service_date").alias("last_service"),
    )
    after = svc.filter((F.col("service_date") >= cut) & (F.col("service_date") < F.date_add(cut, RETURN_DAYS)))
    returned = after.select("vin").distinct().withColumn("label", F.lit(1.0))
    base = sold.join(before, "vin", "left").join(returned, "vin", "left")
    return base.select(
        "vin",
        F.datediff(cut, F.col("last_sale")).cast("double").alias("days_since_sale"),
        F.coalesce(F.col("services"), F.lit(0)).cast("double").alias("services"),
        F.coalesce(F.col("services_last_year"), F.lit(0)).cast("double").alias("services_last_year"),
        F.coalesce(F.datediff(cut, F.col("last_service")), F.datediff(cut, F.col("last_sale"))).cast("double").alias(
            "days_since_service"
        ),
        price_class("price").alias("price_class"),
        F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
    )


RETURN_FEATURES = ["days_since_sale", "services", "services_last_year", "days_since_service", "price_class_idx"]


def return_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="price_class", outputCol="price_class_idx").setHandleInvalid("keep"),
            VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )


def vehicle_return_model(sales_clean: DataFrame, after_sales_clean: DataFrame) -> tuple[DataFrame, float]:
    """Probability that each sold vehicle returns for service within a year of the latest date.

    Trains on the cut-off two years before the end of the data, measures the area under the
    ROC curve on the cut-off one year before the end (held out, later in time), then scores
    every vehicle at the end of the data. Returns the scores and the held-out AUC. Fitting and
    scoring read their rows many times, so the clean views and the features are written once.
    """
    sales_clean = stored(sales_clean.select("vin", "invoice_date", "price_amount", "model"), "sold")
    after_sales_clean = stored(after_sales_clean.select("vin", "service_date"), "serviced")
    last = F.max("service_date")
    end, test_cut, train_cut = after_sales_clean.agg(last, F.add_months(last, -12), F.add_months(last, -24)).first()
    train = stored(return_features(sales_clean, after_sales_clean, train_cut), "return-training")
    test = stored(return_features(sales_clean, after_sales_clean, test_cut), "return-test")
    model = return_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    latest = return_features(sales_clean, after_sales_clean, end)
    scored = model.transform(latest).select(
        "vin",
        F.lit(end).cast("date").alias("cutoff"),
        vector_to_array("probability")[1].alias("return_probability"),
        F.col("prediction").cast("int").alias("predicted_return"),
        F.lit(auc).alias("holdout_auc"),
    )
    return scored, auc


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    sales = views.sales_clean(read_table(spark, root, "sales_raw"))
    services = views.after_sales_clean(read_table(spark, root, "after_sales_raw"))
    return sales, services


def service_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return service_demand_forecast(_sources(spark, root)[1])


def service_priority_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return service_priority_forecast(_sources(spark, root)[1])


def vehicle_return_model_job(spark: SparkSession, root: str) -> DataFrame:
    sales, services = _sources(spark, root)
    return vehicle_return_model(sales, services)[0]

