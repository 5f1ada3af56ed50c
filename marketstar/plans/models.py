"""Models over the fact lines: RFM clusters, repeat-purchase propensity, GMV forecast and
account linking.  Training and scoring run as Spark ML or Spark SQL jobs; nothing is
collected except the fitted model parameters and one sum per calendar month.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.operators.components import connected_components
from marketstar.plans.rfm import AS_OF, rfm_metrics

PERSON = "customer_unique_id"


# RFM clusters -----------------------------------------------------------------------------

def rfm_kmeans_clusters(lines_df: DataFrame, k: int = 4, as_of: date = AS_OF, seed: int = 7) -> DataFrame:
    """Cluster persons on standardized recency, log frequency and log monetary value.

    Frequency and spend are heavily right-skewed, so they enter as ``log1p``; all three are
    scaled to unit variance so no measure dominates the distance.  k-means|| initialisation
    and Lloyd iterations run distributed.
    """
    metrics = rfm_metrics(lines_df, as_of)
    features = metrics.select(
        PERSON, "recency", "frequency", "monetary",
        F.col("recency").cast("double").alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.coalesce(F.col("monetary"), F.lit(0)).cast("double")).alias("f_monetary"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(PERSON, "recency", "frequency", "monetary",
                                            F.col("cluster").cast("int").alias("cluster"))


# Repeat-purchase propensity ---------------------------------------------------------------

CATEGORICAL = ["first_category", "first_state"]
NUMERIC = ["first_lines", "log_first_amount", "freight_share", "first_month"]


def first_purchase_features(lines_df: DataFrame) -> DataFrame:
    """Per person: their first purchase day, what it looked like, and their second day.

    Per-day rows are reduced per person with an aggregation; the window over a person's
    purchase days is bounded by the calendar length.
    """
    persons = lines_df.where(F.col(PERSON).isNotNull())
    per_day = persons.groupBy(PERSON, "full_date").agg(
        F.count(F.lit(1)).alias("day_lines"),
        F.sum("total_amount").alias("day_amount"),
        F.sum("freight_value").alias("day_freight"),
        F.min("category_english").alias("day_category"),
        F.min("buyer_state").alias("day_state"),
    )
    ranked = per_day.withColumn("day_rank", F.row_number().over(Window.partitionBy(PERSON).orderBy("full_date")))
    per_person = ranked.groupBy(PERSON).agg(
        F.min(F.when(F.col("day_rank") == 1, F.struct("full_date", "day_lines", "day_amount", "day_freight",
                                                      "day_category", "day_state"))).alias("f"),
        F.min(F.when(F.col("day_rank") == 2, F.col("full_date"))).alias("second_date"),
        F.sum("day_lines").alias("lines"),
    )
    return per_person.select(
        PERSON,
        F.col("f.full_date").alias("first_date"),
        "second_date",
        "lines",
        F.col("f.day_lines").cast("double").alias("first_lines"),
        F.log1p(F.coalesce(F.col("f.day_amount"), F.lit(0)).cast("double")).alias("log_first_amount"),
        F.coalesce(F.col("f.day_freight") / F.col("f.day_amount"), F.lit(0)).cast("double").alias("freight_share"),
        F.coalesce(F.col("f.day_category"), F.lit("unknown")).alias("first_category"),
        F.coalesce(F.col("f.day_state"), F.lit("unknown")).alias("first_state"),
        F.month(F.col("f.full_date")).cast("double").alias("first_month"),
    )


def _labelled(features: DataFrame, last_day: date, horizon_days: int) -> DataFrame:
    """Persons whose first day is at least ``horizon_days`` before ``last_day``, labelled by
    whether a second purchase day followed within the horizon."""
    cutoff = F.date_sub(F.lit(last_day), horizon_days)
    label = (F.col("second_date").isNotNull()
             & (F.datediff("second_date", "first_date") <= horizon_days)).cast("double")
    return features.where(F.col("first_date") <= cutoff).withColumn("label", label)


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


def _last_day(lines_df: DataFrame) -> date:
    return lines_df.agg(F.max("full_date")).first()[0]


def repeat_purchase_propensity(lines_df: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Probability that each one-time buyer (exactly one line) buys again within the horizon.

    The model is trained on persons who first bought early enough to observe a full
    horizon, so the label is known for them; it is then applied to the one-time buyers.
    """
    features = first_purchase_features(lines_df)
    model = _pipeline().fit(_labelled(features, _last_day(lines_df), horizon_days))
    one_time = features.where(F.col("lines") == 1)
    scored = model.transform(one_time)
    return scored.select(PERSON, "first_date", "first_category", "first_state",
                         vector_to_array("probability")[1].alias("propensity"))


def propensity_holdout(lines_df: DataFrame, horizon_days: int = 180, test_share: float = 0.2) -> dict:
    """Held-out check: train on the earliest persons, score the latest labelled ones.

    Returns the held-out area under the ROC curve and the positive rate.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = _labelled(first_purchase_features(lines_df), _last_day(lines_df), horizon_days)
    boundary = labelled.selectExpr(f"percentile_approx(first_date, {1 - test_share}) AS b").first().b
    train = labelled.where(F.col("first_date") < F.lit(boundary))
    test = labelled.where(F.col("first_date") >= F.lit(boundary))
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    rate = test.agg(F.avg("label")).first()[0]
    return {"auc": auc, "positive_rate": rate}


# Monthly GMV forecast ---------------------------------------------------------------------

def _exponential(t: np.ndarray, value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Constant growth rate over all months, times the mean factor of the calendar month."""
    slope, start = np.polyfit(t - t[0], np.log(value), 1) if len(t) > 1 else (0.0, np.log(value[0]))
    rest = np.log(value) - start - slope * (t - t[0])
    season = [rest[t % 12 == m % 12].mean() if (t % 12 == m % 12).any() else 0.0 for m in at]
    return np.exp(start + slope * (at - t[0]) + np.array(season))


def _damped_line(t: np.ndarray, value: np.ndarray, at: np.ndarray, months: int = 12, damping: float = 0.8) -> np.ndarray:
    """The straight line through the last ``months`` months, whose rise fades by ``damping`` each month ahead."""
    recent = t > t[-1] - months
    x, y = t[recent] - t[-1], value[recent]
    slope, level = np.polyfit(x, y, 1) if len(x) > 1 else (0.0, y[0])
    ahead = np.maximum(at - t[-1], 0)
    steps = np.minimum(at - t[-1], 0) + (1 - damping ** ahead) / (1 - damping)
    return np.maximum(level + slope * steps, 0)


def monthly_gmv_forecast(lines_df: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast gross merchandise value for the ``horizon`` months after the last month with lines.

    Spark sums the lines to one row per calendar month.  Two trends are fitted without the last months, and
    the one that comes closer to them is fitted again on all.  History rows carry the actual value
    next to the fitted one.  Without lines there is no forecast.
    """
    months = (lines_df.groupBy("year", "month").agg(F.sum("total_amount").cast("decimal(20,2)").alias("gmv"))
              .where(F.col("gmv") > 0).orderBy("year", "month").collect())
    rows = []
    if months:
        t = np.array([r.year * 12 + r.month - 1 for r in months])
        value = np.array([float(r.gmv) for r in months])
        known = len(t) - min(horizon, len(t) // 3)

        def miss(trend) -> float:
            return float(np.abs(trend(t[:known], value[:known], t[known:]) / value[known:] - 1).sum())

        at = np.concatenate([t, t[-1] + np.arange(1, horizon + 1)])
        fitted = min((_damped_line, _exponential), key=miss)(t, value, at)
        actual = [r.gmv for r in months] + [None] * horizon
        rows = [(int(m // 12), int(m % 12 + 1), "forecast" if g is None else "history", g, Decimal(f"{f:.2f}"))
                for m, g, f in zip(at, actual, fitted)]
    return lines_df.sparkSession.createDataFrame(
        rows, "year int, month int, kind string, gmv decimal(20,2), forecast_gmv decimal(20,2)")


# Account linking --------------------------------------------------------------------------

def linked_accounts(buyer_rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Accounts with an equal e-mail hash, or an equal phone hash in one zip, as one identity.

    Returns customer_id, customer_unique_id, zip_code and identity, the smallest account id of the
    group.  A phone alone links nobody: shops enter placeholder numbers for buyers all over the country.
    Every account is tied to the first one with the same contact, so a much-used contact makes no pairs.
    """
    accounts = buyer_rows.select("customer_id", PERSON, "zip_code").distinct()
    reach = contacts.join(accounts.groupBy("customer_id").agg(F.min("zip_code").alias("zip_code")), "customer_id")
    keys = reach.select("customer_id", F.explode(F.array(
        F.struct(F.lit("").alias("zip"), F.col("email_hash").alias("contact")),
        F.struct(F.col("zip_code").alias("zip"), F.col("phone_hash").alias("contact")))).alias("key")).where(
        F.col("key.zip").isNotNull() & F.col("key.contact").isNotNull())
    first = keys.groupBy("key").agg(F.min("customer_id").alias("first"))
    groups = connected_components(keys.join(first, "key").select("first", "customer_id"))
    return accounts.join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left").select(
        "customer_id", PERSON, "zip_code", F.coalesce("component", "customer_id").alias("identity"))


def customer_identity_resolution(buyer_rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each account with the person it resolves to: the smallest person id among its linked accounts."""
    found = linked_accounts(buyer_rows, contacts)
    person = found.groupBy("identity").agg(F.min(PERSON).alias("resolved_person_id"))
    return found.join(person, "identity").select(
        "customer_id", PERSON, "zip_code", "resolved_person_id", (F.col("resolved_person_id") != F.col(PERSON)).alias("linked"))


def linking_quality(buyer_rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Precision and recall of account linking over pairs of accounts, judged by the known person ids.

    Pairs are counted from group sizes, so none is ever formed.
    """
    found = linked_accounts(buyer_rows, contacts).select("customer_id", PERSON, "identity").distinct()
    count = lambda *by: found.groupBy(*by).count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    same, linked, both = count(PERSON), count("identity"), count("identity", PERSON)
    return buyer_rows.sparkSession.createDataFrame(
        [(same, linked, both, both / linked if linked else None, both / same if same else None)],
        "same_person_pairs long, linked_pairs long, linked_same_person long, precision double, recall double")
