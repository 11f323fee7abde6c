"""Learning jobs over the product master and the sales history.

* ``subcategory_from_name`` learns a product's subcategory from its name with
  a Spark ML pipeline (tokens and word pairs, hashed term frequencies,
  multinomial naive Bayes), trained only on products the lookup labels and
  never on the hold-out (ids divisible by 10).  Names are lower-cased and
  trimmed first, so case and surrounding blanks never change a prediction.
* ``daily_product_demand_forecast`` forecasts each product's daily units for
  the month after the last complete day of history with an intermittent-demand
  model (chance of a sale day x median sale-day units x weekday factor);
  ``demand_forecast_backtest`` measures it on a held-out month.  All of it is
  DataFrame aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.calendar import utc_date
from loom.plans.cleaning import current_products_frame, latest_order_details_frame
from loom.plans.sales import subcategory_lookup_frame
from loom.operators.relational import checked_broadcast
from loom.session import fresh_work_dir
from loom.sources import tables as T
from loom.sources.sinks import write_staged_table

HOLDOUT_MODULUS = 10


def normalized_name(col: str = "product_name"):
    return F.lower(F.trim(F.col(col)))


def name_classifier(num_features: int = 1 << 14, smoothing: float = 0.5):
    """Unfitted pipeline: class id -> label index; normalized name -> words and
    word pairs -> hashed counts -> multinomial naive Bayes.  The model is a
    dense classes x ``num_features`` matrix shipped to every scoring task, so
    the hashed space is kept small (2^14 buckets, far above a product-name
    vocabulary)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer

    return Pipeline(stages=[
        StringIndexer(inputCol="class_id", outputCol="label", stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        # The head noun phrase precedes ", size" and " - colour"; its last one
        # and two words name the kind of product, so they are added as terms
        # of their own next to the head's words.
        SQLTransformer(statement=(
            "SELECT *, regexp_replace(lower(trim(product_name)), '(,| - ).*$', '') AS head FROM __THIS__")),
        RegexTokenizer(inputCol="head", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement=(
            "SELECT *, concat(words, transform(slice(reverse(words), 1, 1), w -> concat('last:', w)),"
            " transform(slice(reverse(pairs), 1, 1), p -> concat('last2:', p))) AS terms FROM __THIS__")),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def labelled_products(current: DataFrame, lookup: DataFrame) -> DataFrame:
    known = checked_broadcast(lookup.select("product_subcategory_id"))
    return current.join(known, "product_subcategory_id", "inner") \
        .withColumn("class_id", F.col("product_subcategory_id").cast("string"))


def subcategory_from_name_frame(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(product_id, predicted_subcategory_id)`` for every current product."""
    labelled = labelled_products(current, lookup)
    train = labelled.where(F.col("product_id") % HOLDOUT_MODULUS != 0)
    model = name_classifier().fit(train)
    # Naive Bayes predicts a label index; map it back to the subcategory id.
    classes = F.array(*[F.lit(int(c)) for c in model.stages[0].labels])
    scored = model.transform(current.select("product_id", "product_name", F.lit("0").alias("class_id")))
    predicted = F.element_at(classes, F.col("prediction").cast("int") + 1)
    return scored.select("product_id", predicted.cast("bigint").alias("predicted_subcategory_id"))


def subcategory_from_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted subcategory for every current product, learned from names."""
    current = current_products_frame(T.products(spark, base_dir),
                                     ["product_id", "product_name", "product_subcategory_id", "modified_date"])
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    return subcategory_from_name_frame(current, lookup)


def holdout_accuracy(spark: SparkSession, base_dir: str) -> float:
    """Share of hold-out products whose predicted subcategory is right."""
    current = current_products_frame(T.products(spark, base_dir),
                                     ["product_id", "product_name", "product_subcategory_id", "modified_date"])
    lookup = subcategory_lookup_frame(T.product_subcategories(spark, base_dir))
    pred = subcategory_from_name_frame(current, lookup)
    held = labelled_products(current, lookup).where(F.col("product_id") % HOLDOUT_MODULUS == 0)
    row = held.join(pred, "product_id").agg(
        F.avg((F.col("predicted_subcategory_id") == F.col("product_subcategory_id")).cast("double"))).first()
    return float(row[0] or 0.0)


def daily_demand_frame(order_details: DataFrame) -> DataFrame:
    """Units sold per product and UTC day over current lines (returns and
    zero-quantity lines are not demand)."""
    latest = latest_order_details_frame(order_details).where(F.col("order_qty") > 0)
    return latest.groupBy("product_id", utc_date("modified_date").alias("day")) \
        .agg(F.sum("order_qty").cast("double").alias("units"))


def _staged_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily demand computed once and written, for the several steps that read it."""
    return write_staged_table(daily_demand_frame(T.order_details(spark, base_dir)), fresh_work_dir(spark, "daily-demand"))


def last_complete_day(daily: DataFrame, min_share: float = 0.5):
    """The last day whose total volume (units over all products) reaches
    ``min_share`` of the median day's; a thin trailing edge of the history,
    where lines are still arriving, is not treated as observed demand."""
    per_day = daily.groupBy("day").agg(F.sum(F.abs("units")).alias("v"))
    median = per_day.agg(F.percentile_approx("v", 0.5, 1000)).first()[0]
    if median is None:
        return None
    return per_day.where(F.col("v") >= F.lit(float(median) * min_share)).agg(F.max("day")).first()[0]


def forecast_frame(daily: DataFrame, horizon_days: int = 30, half_life_days: float = 60.0) -> DataFrame:
    """Per product ever sold and future day, an intermittent-demand forecast
    from the whole history, in which a day counts half as much as one
    ``half_life_days`` later:

        units(day) = P(sale on a day) x median units on a sale day x weekday factor

    The median keeps rare bulk orders from inflating the forecast; the weekday
    factor is the product's share of sale days on that weekday, smoothed
    towards uniform."""
    cutoff = last_complete_day(daily)
    if cutoff is None:
        return daily.sparkSession.createDataFrame([], "product_id bigint, forecast_day date, forecast_units double")
    days = (cutoff - daily.agg(F.min("day")).first()[0]).days + 1
    fade = 0.5 ** (1 / half_life_days)
    all_days = (1 - fade ** days) / (1 - fade)
    age = F.greatest(F.datediff(F.lit(cutoff), "day"), F.lit(0))
    recent = daily.where(F.col("units") > 0).withColumns({"dow": F.dayofweek("day"), "weight": F.pow(F.lit(fade), age)})
    per_product = recent.groupBy("product_id").agg(
        F.least(F.sum("weight") / all_days, F.lit(1.0)).alias("p_sale"),
        F.percentile_approx("units", 0.5, 1000).alias("size"),
        F.count(F.lit(1)).alias("sale_days"))
    per_dow = recent.groupBy("product_id", "dow").agg(F.count(F.lit(1)).alias("dow_days"))
    # Every product gets every horizon day, generated per row (no join
    # against a day table); weekdays without recent sales keep the smoothing.
    first, last = F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), horizon_days)
    grid = per_product.select("*", F.explode(F.sequence(first, last)).alias("forecast_day")) \
        .withColumn("dow", F.dayofweek("forecast_day"))
    joined = grid.join(per_dow, ["product_id", "dow"], "left")
    factor = (F.coalesce(F.col("dow_days"), F.lit(0)) + F.lit(1.0)) / (F.col("sale_days") / F.lit(7.0) + F.lit(1.0))
    units = F.col("p_sale") * F.col("size") * factor
    return joined.select("product_id", "forecast_day", units.alias("forecast_units"))


def daily_product_demand_forecast(spark: SparkSession, base_dir: str, horizon_days: int = 30) -> DataFrame:
    """Next month's daily units of every product ever sold."""
    return forecast_frame(_staged_demand(spark, base_dir), horizon_days)


def forecast_backtest(daily: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Held-out check of the forecast: fit on all days but the last
    ``horizon_days``, forecast those days and compare with the actual units.
    Reports the root mean squared error per product-day and the mean absolute
    error of each product's month total, for the forecast and for two
    references: zero, and the flat average of the last 28 days."""
    last = last_complete_day(daily)
    schema = "rmse double, rmse_zero double, rmse_flat double, month_mae double, month_mae_zero double, " \
             "month_mae_flat double"
    if last is None:
        return daily.sparkSession.createDataFrame([], schema)
    cutoff = F.date_sub(F.lit(last), horizon_days)
    history = daily.where(F.col("day") <= cutoff)
    actual = daily.where(F.col("day") > cutoff).select("product_id", F.col("day").alias("forecast_day"), "units")
    forecast = forecast_frame(history, horizon_days)
    flat = history.where(F.col("day") > F.date_sub(cutoff, 28)).groupBy("product_id") \
        .agg((F.sum("units") / 28).alias("flat"))
    both = forecast.join(actual, ["product_id", "forecast_day"], "full").join(flat, "product_id", "left") \
        .select("product_id", F.coalesce("units", F.lit(0.0)).alias("a"),
                F.coalesce("forecast_units", F.lit(0.0)).alias("f"), F.coalesce("flat", F.lit(0.0)).alias("z"))
    days = F.lit(float(horizon_days))
    per_product = both.groupBy("product_id").agg(
        F.sum("a").alias("a"), F.sum("f").alias("f"), F.max("z").alias("z"),
        F.sum((F.col("f") - F.col("a")) ** 2).alias("se"), F.sum(F.col("a") ** 2).alias("se_zero"),
        F.sum((F.col("z") - F.col("a")) ** 2).alias("se_flat_seen"), F.count(F.lit(1)).alias("n_seen"))
    # Days with neither a forecast nor a sale still carry the flat forecast.
    se_flat = F.col("se_flat_seen") + (days - F.col("n_seen")) * F.col("z") ** 2
    n = F.sum(days)
    return per_product.agg(
        F.sqrt(F.sum("se") / n).alias("rmse"), F.sqrt(F.sum("se_zero") / n).alias("rmse_zero"),
        F.sqrt(F.sum(se_flat) / n).alias("rmse_flat"),
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("month_mae"), F.avg(F.abs(F.col("a"))).alias("month_mae_zero"),
        F.avg(F.abs(F.col("z") * days - F.col("a"))).alias("month_mae_flat"))


def demand_forecast_backtest(spark: SparkSession, base_dir: str, horizon_days: int = 30) -> DataFrame:
    """Errors of the demand forecast on the last complete month, held out."""
    return forecast_backtest(_staged_demand(spark, base_dir), horizon_days)
