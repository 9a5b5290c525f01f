"""How likely recently active visitors are to buy soon, learned from the weeks before.

A logistic regression learns from visitors as they were a few weeks earlier:
their behaviour up to a day, and whether they bought in the week after it,
all of which lies before the day of prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S

HISTORY_DAYS = 28
OUTLOOK_DAYS = 7
#: Weeks before the day of prediction whose outcomes are learned from.
WEEKS = 2
FEATURES = ("rows", "recent_rows", "days", "quiet_days", "views", "carts", "checkouts", "purchases", "sessions")


def behaviour(loaded: DataFrame, day: dt.date) -> DataFrame:
    """One row for each visitor active in the four weeks up to ``day``: what they did."""
    age = F.datediff(F.lit(day), S.PARTITION_COLUMN)
    rows = loaded.where(F.col("user_pseudo_id").isNotNull() & age.between(0, HISTORY_DAYS - 1))

    def times(event: str) -> Column:
        return F.count_if(F.col("event_name") == event)

    counts = {
        "rows": F.count(F.lit(1)), "recent_rows": F.count_if(age < OUTLOOK_DAYS),
        "days": F.count_distinct(S.PARTITION_COLUMN), "quiet_days": F.min(age),
        "views": times(S.VIEW_ITEM), "carts": times(S.ADD_TO_CART), "checkouts": times(S.BEGIN_CHECKOUT),
        "purchases": times(S.PURCHASE), "sessions": times(S.SESSION_START),
    }
    return rows.groupBy("user_pseudo_id").agg(*[F.log1p(v).alias(k) for k, v in counts.items()])


def buyers(loaded: DataFrame, day: dt.date) -> DataFrame:
    """The visitors who buy in the week after ``day``."""
    ahead = F.datediff(S.PARTITION_COLUMN, F.lit(day)).between(1, OUTLOOK_DAYS)
    bought = loaded.where((F.col("event_name") == S.PURCHASE) & F.col("user_pseudo_id").isNotNull() & ahead)
    return bought.select("user_pseudo_id", F.lit(True).alias("purchased")).distinct()


def _outcomes(loaded: DataFrame, day: dt.date) -> DataFrame:
    known = behaviour(loaded, day).join(buyers(loaded, day), "user_pseudo_id", "left")
    return known.withColumn("purchased", F.coalesce("purchased", F.lit(False)))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def learn(loaded: DataFrame, day: dt.date) -> LogisticRegressionModel | float:
    """The model of who buys, from rows up to ``day`` only.

    A plain share if the past holds buyers only, or none.
    """
    past = loaded.where(F.col(S.PARTITION_COLUMN) <= F.lit(day))
    known = None
    for week in range(1, WEEKS + 1):
        then = _outcomes(past, day - dt.timedelta(days=OUTLOOK_DAYS * week))
        known = then if known is None else known.unionByName(then)
    known = known.withColumn("label", F.col("purchased").cast("double")).persist()
    try:
        share = known.agg(F.avg("label")).first()[0] or 0.0
        if share in (0.0, 1.0):
            return share
        return LogisticRegression(regParam=1e-3, maxIter=50).fit(_assembled(known))
    finally:
        known.unpersist()


def purchase_propensity(loaded: DataFrame, day: dt.date) -> DataFrame:
    """Every recently active visitor's chance to buy in the week after ``day``.

    ``purchased`` tells who did; it plays no part in the chance.
    """
    model = learn(loaded, day)
    visitors = _outcomes(loaded, day)
    if isinstance(model, float):
        chance, scored = F.lit(model), visitors
    else:
        scored = model.transform(_assembled(visitors))
        chance = vector_to_array("probability")[1]
    return scored.select("user_pseudo_id", chance.alias("purchase_probability"), "purchased")
