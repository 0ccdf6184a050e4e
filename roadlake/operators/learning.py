"""Learned models over the hourly fact: flow forecast, speed imputation and a
data-error classifier.

The forecast and the imputation models are sums and counts per group (a
recency-weighted seasonal mean; a least-squares line per site and category
with an hour-of-day correction), so training is one partially pre-aggregated
shuffle however large a site is. The classifier is Spark ML logistic
regression, trained with distributed gradient steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("id_meetlocatie", "ndw_index", "rijstrook_rijbaan")

# Weight of an observation halves every this many weeks before the last delivered date.
FORECAST_HALF_LIFE_WEEKS = 4.0
FORECAST_DAYS = 7


def _series_key() -> Column:
    return F.md5(F.to_json(F.array(*(F.col(c) for c in SERIES))))


def _hour_of_week(date_col: Column, hour_col: Column) -> Column:
    return (F.weekday(date_col) * 24 + hour_col).cast("int")


def flow_forecast(fact: DataFrame, days: int = FORECAST_DAYS, half_life_weeks: float = FORECAST_HALF_LIFE_WEEKS) -> DataFrame:
    """Hourly total-flow forecast of every series for the ``days`` days after the last delivered date.

    The model of a series is its recency-weighted mean flow per hour of the
    week, falling back to the hour of the day and then to the series mean
    where an hour of the week was never observed. The fact is aggregated once,
    to at most 168 rows a series; the coarser levels are sums of those.
    """
    last = fact.agg(F.max("meetdatum")).scalar()
    total = fact.where(F.col("is_totaalverkeer") & F.col("meetdatum").isNotNull()).select(
        _series_key().alias("_s"), *SERIES,
        _hour_of_week(F.col("meetdatum"), F.col("meetuur")).alias("_how"),
        F.pow(F.lit(0.5), F.datediff(last, "meetdatum") / F.lit(7.0 * half_life_weeks)).alias("_w"),
        F.when(F.col("is_volledig_uur") & F.col("intensiteit_bruikbaar"), F.col("gem_intensiteit").cast("double")).alias("_x"),
    )
    observed = total.groupBy("_s", *SERIES, "_how").agg(
        F.sum(F.col("_w") * F.col("_x")).alias("_wx"), F.sum(F.when(F.col("_x").isNotNull(), F.col("_w"))).alias("_w"), F.count("_x").alias("_n"))
    week = observed.groupBy("_s").agg(*(F.first(c).alias(c) for c in SERIES)).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("_how"))
    week = week.join(observed.drop(*SERIES), ["_s", "_how"], "left").withColumn("meetuur", (F.col("_how") % 24).cast("smallint"))
    levels = {"hour_of_week": ["_s", "_how"], "hour_of_day": ["_s", "meetuur"], "series_mean": ["_s"]}
    for name, keys in levels.items():
        group = Window.partitionBy(*keys)
        week = week.withColumns({
            f"{name}_flow": F.try_divide(F.sum("_wx").over(group), F.sum("_w").over(group)), f"{name}_n": F.sum("_n").over(group)})
    dates = F.sequence(F.date_add(last, F.lit(1)), F.date_add(last, F.lit(days)))
    out = week.withColumn("_dates", dates).select(
        "*", F.explode(F.filter("_dates", lambda d: F.weekday(d) == F.floor(F.col("_how") / 24))).alias("forecast_date"))

    def first_known(value: Callable[[str], Column]) -> Column:
        return F.coalesce(*(F.when(F.col(f"{n}_flow").isNotNull(), value(n)) for n in levels))

    return out.select(
        *SERIES,
        (F.col("forecast_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("meetuur").cast("int"))).alias(
            "forecast_start"
        ),
        "forecast_date",
        "meetuur",
        first_known(lambda n: F.col(f"{n}_flow")).alias("forecast_flow"),
        F.coalesce(first_known(lambda n: F.col(f"{n}_n")), F.lit(0)).cast("bigint").alias("training_hours"),
        first_known(F.lit).alias("basis"),
    )


def _speed_lines(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per group the mean speed and the least-squares line of speed on flow."""
    x, y = F.col("gem_intensiteit").cast("double"), F.col("gem_snelheid").cast("double")
    sums = rows.groupBy(*keys).agg(
        F.covar_pop(x, y).alias("_c"), F.var_pop(x).alias("_v"), F.avg(x).alias("_mx"), F.avg(y).alias(f"{prefix}_mean"))
    slope = F.when(F.col("_v") > 0, F.try_divide(F.col("_c"), F.col("_v")))
    return sums.select(*keys, f"{prefix}_mean", slope.alias(f"{prefix}_slope"),
                       (F.col(f"{prefix}_mean") - slope * F.col("_mx")).alias(f"{prefix}_start"))


def speed_imputation(fact: DataFrame) -> DataFrame:
    """Estimated speeds for hours whose flow is usable but whose speed is missing or unusable.

    Flows of vehicle categories are not comparable, so each site and category
    has a least-squares line of speed on flow of its own, fitted on hours with
    both measures usable, plus a mean residual per hour of the day. Without a
    usable fit the mean speed of the site and category is taken, then the line
    and the mean of the category over the network.
    """
    x, y = F.col("gem_intensiteit").cast("double"), F.col("gem_snelheid").cast("double")
    # Rows without a category are one of their own.
    rows = fact.where("intensiteit_bruikbaar").withColumn("_category", F.coalesce("voertuigcategorie", F.lit("")))
    both = rows.where("snelheid_bruikbaar")
    site, network = ["id_meetlocatie", "_category"], ["_category"]
    own, shared = _speed_lines(both, site, "site"), _speed_lines(both, network, "network")
    line = F.col("site_start") + F.col("site_slope") * x
    by_hour = both.join(own, site).groupBy(*site, "meetuur").agg(F.avg(y - line).alias("_residual"))
    scored = rows.where(~F.col("snelheid_bruikbaar")).join(own, site, "left").join(by_hour, [*site, "meetuur"], "left").join(
        shared, network, "left")
    estimates = {
        "site_regression": line + F.coalesce("_residual", F.lit(0.0)),
        "site_mean": F.col("site_mean"),
        "network_regression": F.col("network_start") + F.col("network_slope") * x,
        "network_mean": F.col("network_mean"),
    }
    return scored.select(
        "gold_record_id",
        "id_meetlocatie",
        "ndw_index",
        "rijstrook_rijbaan",
        "voertuigcategorie",
        "start_meetperiode",
        "kwaliteitsstatus",
        "gem_intensiteit",
        F.when(F.coalesce(*estimates.values()).isNotNull(), F.greatest(F.coalesce(*estimates.values()), F.lit(0.0))).alias(
            "imputed_snelheid"),
        F.coalesce(*(F.when(e.isNotNull(), name) for name, e in estimates.items())).alias("method"),
    )


CLASSIFIER_FEATURES = (
    "flow",
    "flow_missing",
    "speed",
    "speed_missing",
    "waarnemingen_intensiteit",
    "waarnemingen_snelheid",
    "gebruikte_minuten_intensiteit",
    "gebruikte_minuten_snelheid",
    "meetduur_minuten",
    "meetuur",
    "is_totaalverkeer",
    "excluded",
)


def error_features(fact: DataFrame) -> DataFrame:
    """Numeric features and the label (flow error code 1) of every fact row."""
    def d(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return fact.select(
        "gold_record_id",
        (F.coalesce(F.col("data_error_intensiteit"), F.lit(0)) == 1).cast("double").alias("label"),
        d("gem_intensiteit").alias("flow"),
        F.col("gem_intensiteit").isNull().cast("double").alias("flow_missing"),
        d("gem_snelheid").alias("speed"),
        F.col("gem_snelheid").isNull().cast("double").alias("speed_missing"),
        d("waarnemingen_intensiteit").alias("waarnemingen_intensiteit"),
        d("waarnemingen_snelheid").alias("waarnemingen_snelheid"),
        d("gebruikte_minuten_intensiteit").alias("gebruikte_minuten_intensiteit"),
        d("gebruikte_minuten_snelheid").alias("gebruikte_minuten_snelheid"),
        d("meetduur_minuten").alias("meetduur_minuten"),
        d("meetuur").alias("meetuur"),
        F.col("is_totaalverkeer").cast("double").alias("is_totaalverkeer"),
        F.col("technical_exclusion").isNotNull().cast("double").alias("excluded"),
    )


def error_code_classifier(fact: DataFrame, seed: int = 17, test_fraction: float = 0.2) -> DataFrame:
    """Train a logistic-regression classifier of flow data errors and report held-out quality.

    Classes are weighted by their inverse frequency so the rare error class
    counts as much as the normal one. Returns one row with the split sizes,
    the error rate, area under the ROC curve and accuracy on the held-out rows,
    next to the accuracy of always predicting the majority class.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = error_features(fact)
    train, test = data.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    rate = train.agg(F.avg("label").alias("r")).first()["r"] or 0.0
    pos_w = 0.5 / rate if rate > 0 else 1.0
    neg_w = 0.5 / (1.0 - rate) if rate < 1 else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, pos_w).otherwise(neg_w))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("test_error_rate"),
    )
    train_rows = train.count()
    return summary.select(
        F.lit("logistic_regression").alias("model"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        "test_rows",
        F.lit(float(rate)).alias("train_error_rate"),
        "test_error_rate",
        F.lit(float(auc)).alias("auc"),
        "accuracy",
        F.greatest(F.col("test_error_rate"), 1 - F.col("test_error_rate")).alias("majority_accuracy"),
    )
