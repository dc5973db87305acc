"""Which users will come back, judged from their behaviour up to a cut.

Rewards work best on users who are about to leave.  A logistic regression
learns from three quarters of the users who returned after the cut; the last
quarter is set aside to measure its error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.plans.features import ts
from wayfarer.session import stage
from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import Tables

CUT = "2023-06-01 00:00:00"
# Days since the latest session, in steps within which returning is equally likely.
QUIET_STEPS = [0.0, 3.0, 7.0, 14.0, 21.0, 30.0, 45.0, 60.0, 90.0, float("inf")]
NUMBERS = ["visits", "recent_visits", "booked", "cancelled", "clicks", "member_days", "age"]


def past_behaviour(sessions: DataFrame, users: DataFrame, cut: str = CUT) -> DataFrame:
    """One row per user with a session before ``cut``: behaviour until then, and ``returned``.

    Missing values count as 0.
    """
    start, at = F.col("session_start"), ts(cut)
    early = start < at

    def share(flag: Column) -> Column:
        return F.coalesce(F.avg(F.when(early, F.coalesce(flag, F.lit(False)).cast("double"))), F.lit(0.0))

    history = sessions.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count_if(early).alias("n"), F.max(F.when(early, start)).alias("latest"),
        F.log1p(F.count_if(early & (start >= at - F.expr("INTERVAL 30 DAYS")))).alias("recent_visits"),
        share(F.col("flight_booked") | F.col("hotel_booked")).alias("booked"),
        share(F.col("cancellation")).alias("cancelled"),
        F.log1p(F.coalesce(F.avg(F.when(early, F.col("page_clicks"))), F.lit(0.0))).alias("clicks"),
        F.coalesce(F.bool_or(start >= at), F.lit(False)).alias("returned")).where("n > 0")
    days = lambda since: F.coalesce(F.datediff(F.to_date(at), since), F.lit(0)).cast("double")
    return users.select("user_id", "sign_up_date", "birthdate").join(history, "user_id").select(
        "user_id", "returned", (F.pmod(F.xxhash64("user_id"), F.lit(4)) == 0).alias("is_test"),
        F.log1p("n").alias("visits"), "recent_visits", "booked", "cancelled", "clicks",
        (days("sign_up_date") / 365).alias("member_days"), (days("birthdate") / 3650).alias("age"),
        days(F.to_date("latest")).alias("quiet_days"))


def predict_returns(behaviour: DataFrame) -> DataFrame:
    """``p_return``, the probability that each user of ``past_behaviour`` comes back.

    Learned from the users that are not set aside; 0.5 for all if there are none.
    """
    behaviour = stage(behaviour)
    columns = ["user_id", "is_test", "returned"]
    known = behaviour.where("NOT is_test").withColumn("label", F.col("returned").cast("double"))
    if known.isEmpty():
        return behaviour.select(*columns, F.lit(0.5).alias("p_return"))
    model = Pipeline(stages=[
        Bucketizer(splits=QUIET_STEPS, inputCol="quiet_days", outputCol="quiet_step"),
        OneHotEncoder(inputCol="quiet_step", outputCol="quiet", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, "quiet"], outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.001)]).fit(known)
    # the order in which tasks finish moves the last digits of the weights
    chance = F.round(vector_to_array("probability")[1], 4)
    return model.transform(behaviour).select(*columns, chance.alias("p_return"))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Mean squared error on the users set aside, beside that of one constant for everyone.

    The constant is the share of the other users who returned.
    """
    came = F.col("returned").cast("double")
    test = F.col("is_test")
    sums = predictions.agg(
        F.count_if(test).alias("test_users"),
        F.avg(F.when(test, F.pow(F.col("p_return") - came, 2))).alias("error"),
        F.avg(F.when(test, came)).alias("_test"), F.avg(F.when(~test, came)).alias("_other"))
    # mean of (c - y)^2 over y in {0, 1} with mean m: c^2 - 2cm + m
    constant = F.pow("_other", 2) - 2 * F.col("_other") * F.col("_test") + F.col("_test")
    return sums.select("test_users", "error", constant.alias("constant_error"))


def write_predictions(tables: Tables, out_folder: str, cut: str = CUT) -> dict[str, str]:
    """Write ``predictions`` and, beside them, their ``error``; each replaces an earlier run."""
    out = out_folder.rstrip("/")
    predictions = stage(predict_returns(past_behaviour(tables.sessions, tables.users, cut)))
    return {"predictions": write_table(predictions, f"{out}/predictions"),
            "error": write_table(prediction_error(predictions), f"{out}/error")}
