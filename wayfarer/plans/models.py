"""Learned models over the fact table, trained and scored with Spark ML.

Both models use only traveller attributes known at arrival (residence, citizenship, trip
reason, entry channel, gender, age and arrival month), never a departure column. They
train on January-September arrivals and score October-December arrivals. The
missing-departure model is a logistic regression on one-hot codes (unknown and missing
codes get their own index); the stay model predicts medians per group of attributes,
blended with those of coarser groups by how many rows each has.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["i94res", "i94cit", "i94visa", "i94mode", "gender", "arrival_month"]
TRAIN_MONTHS = list(range(1, 10))
SCORE_MONTHS = [10, 11, 12]
KEYS = ["admnum", "arrival_year", "arrival_month"]


def _features(facts: DataFrame) -> DataFrame:
    """Feature columns: codes as text (NULL as its own value), age with a missing flag."""
    cols = {f"{c}_cat": F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in CATEGORICAL}
    cols["age"] = F.coalesce(F.col("i94bir"), F.lit(-1.0))
    cols["age_missing"] = F.col("i94bir").isNull().cast("double")
    return facts.withColumns(cols)


def _indexers() -> list:
    return [
        StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="frequencyDesc")
        for c in CATEGORICAL
    ]


def split_by_quarter(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    month = F.col("arrival_month")
    return facts.filter(month.isin(*TRAIN_MONTHS)), facts.filter(month.isin(*SCORE_MONTHS))


def fit_departure_missing_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on one-hot codes and age; the label is a missing departure."""
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["age", "age_missing"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[*_indexers(), encoder, assembler, lr])
    labelled = _features(train).withColumn("label", (F.col("length_of_stay") == -9999).cast("double"))
    return pipeline.fit(labelled)


def departure_missing_model(facts: DataFrame) -> DataFrame:
    """Probability that each October-December admission has no departure on file.

    When the training months hold only one outcome (or no rows at all) there is nothing
    to separate, and every scored row gets the training rate (0.5 without training rows).
    """
    train, score = split_by_quarter(facts)
    stats = train.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("length_of_stay") == -9999).cast("int")).alias("missing")
    ).first()
    if stats["n"] == 0 or stats["missing"] in (0, stats["n"]):
        rate = 0.5 if stats["n"] == 0 else stats["missing"] / stats["n"]
        return score.select(*KEYS, F.lit(float(rate)).alias("probability"))
    model = fit_departure_missing_model(train)
    scored = model.transform(_features(score))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*KEYS, probability.alias("probability"))


def trip_reason_rate_baseline(facts: DataFrame) -> DataFrame:
    """Scores each October-December admission by its trip reason's missing-departure rate in training."""
    train, score = split_by_quarter(facts)
    rates = train.groupBy("i94visa").agg(F.avg((F.col("length_of_stay") == -9999).cast("double")).alias("_rate"))
    overall = train.agg(F.avg((F.col("length_of_stay") == -9999).cast("double"))).first()[0]
    joined = score.join(rates, score["i94visa"].eqNullSafe(rates["i94visa"]), "left").drop(rates["i94visa"])
    return joined.select(*KEYS, F.coalesce(F.col("_rate"), F.lit(overall)).alias("probability"))


def area_under_roc(scores: DataFrame, facts: DataFrame) -> float:
    """AUC of ``scores`` (keys and probability) against the missing-departure label."""
    labelled = scores.join(facts.select(*KEYS, "length_of_stay"), KEYS).select(
        F.col("probability").alias("rawPrediction"), (F.col("length_of_stay") == -9999).cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(labelled)


# Groupings of the stay model, most specific first, and the training rows that the
# prediction of the next coarser group weighs as much as.
STAY_MODEL_LEVELS = [["i94visa", "i94mode", "i94res"], ["i94visa", "i94mode"], ["i94visa"]]
STAY_MODEL_PRIOR_ROWS = 100


def fit_stay_length_model(train: DataFrame, levels=STAY_MODEL_LEVELS):
    """Medians and row counts of the stay, learned per group of traveller attributes.

    The median minimises absolute error, and stays are long-tailed (study visits run to
    months). Each level is one aggregation whose ``median`` keeps a count per distinct
    stay length, so memory follows distinct stays, not rows.
    """
    tables = [
        (keys, train.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_n{i}"), F.median("length_of_stay").alias(f"_m{i}")))
        for i, keys in enumerate(levels)
    ]
    overall = train.agg(F.median("length_of_stay")).first()[0]
    return tables, float(overall if overall is not None else 0.0)


def _join_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on group attributes, where a missing attribute is a value of its own."""
    renamed = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [rows[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return rows.join(renamed, same, "left").drop(*[f"_{k}" for k in keys])


def apply_stay_length_model(model, rows: DataFrame, prior_rows: int = STAY_MODEL_PRIOR_ROWS) -> DataFrame:
    """Adds ``predicted_stay`` to ``rows``.

    From the overall median down, each group's median is averaged with the prediction of
    the next coarser group, weighted by training rows, so every group counts by its size.
    Predictions are made once per distinct group; the rows themselves are joined once, on
    the most specific attributes.
    """
    tables, overall = model
    finest = tables[0][0]
    groups = rows.select(*finest).distinct()
    for keys, stats in tables:
        groups = _join_group(groups, stats, keys)
    prediction = F.lit(overall)
    for i in reversed(range(len(tables))):
        n, median = F.col(f"_n{i}"), F.col(f"_m{i}")
        prediction = F.coalesce((n * median + prior_rows * prediction) / (n + prior_rows), prediction)
    predicted = groups.select(*finest, F.greatest(prediction, F.lit(0.0)).alias("predicted_stay"))
    return _join_group(rows, predicted, finest)


def stay_length_model(facts: DataFrame) -> DataFrame:
    """Predicted length of stay for every October-December admission with a stay of 0 or more."""
    kept = facts.filter(F.col("length_of_stay") >= 0)
    train, score = split_by_quarter(kept)
    model = fit_stay_length_model(train)
    return apply_stay_length_model(model, score).select(*KEYS, "predicted_stay")


def median_stay_baseline_error(facts: DataFrame, predictions: DataFrame) -> tuple[float, float]:
    """Mean absolute error of the model and of predicting the median training stay everywhere."""
    kept = facts.filter(F.col("length_of_stay") >= 0)
    train, score = split_by_quarter(kept)
    median = train.agg(F.median("length_of_stay")).first()[0]
    joined = predictions.join(score.select(*KEYS, "length_of_stay"), KEYS)
    row = joined.agg(
        F.avg(F.abs(F.col("predicted_stay") - F.col("length_of_stay"))).alias("model"),
        F.avg(F.abs(F.lit(float(median)) - F.col("length_of_stay"))).alias("baseline"),
    ).first()
    return float(row["model"]), float(row["baseline"])


def arrival_forecast_by_residence(facts: DataFrame) -> DataFrame:
    """Next month's admissions per residence code from a least-squares trend over loaded months.

    Every loaded month counts, with 0 for a residence absent from it. The sums the fit
    needs over months (count, sum of month numbers and of their squares) are the same for
    every residence and come from the short list of loaded months; the sums over
    admissions come from one aggregation per residence, so no residence-by-month grid is
    built. The forecast is the trend at the month after the last loaded one, never below 0.
    """
    idx = (F.col("arrival_year") * 12 + F.col("arrival_month") - 1).cast("long")
    months = sorted(r[0] for r in facts.select(idx.alias("i")).distinct().collect())
    if not months:
        return facts.sparkSession.createDataFrame(
            [], "i94res int, forecast_year int, forecast_month int, months_used bigint, "
            "last_admissions bigint, mean_admissions double, trend_per_month double, forecast_admissions double"
        )
    n = float(len(months))
    sx, sxx = float(sum(months)), float(sum(m * m for m in months))
    last, nxt = months[-1], months[-1] + 1
    counts = facts.filter(F.col("i94res").isNotNull()).groupBy("i94res", idx.alias("i")).agg(F.count(F.lit(1)).alias("y"))
    stats = counts.groupBy("i94res").agg(
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("i")).alias("sxy"),
        F.sum(F.when(F.col("i") == last, F.col("y")).otherwise(0)).alias("last_admissions"),
    )
    denom = n * sxx - sx * sx
    slope = F.when(F.lit(denom) != 0, (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denom)).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    forecast = F.greatest(F.lit(0.0), intercept + slope * F.lit(float(nxt)))
    return stats.select(
        "i94res",
        F.lit(nxt // 12).cast("int").alias("forecast_year"),
        F.lit(nxt % 12 + 1).cast("int").alias("forecast_month"),
        F.lit(len(months)).cast("long").alias("months_used"),
        F.col("last_admissions").cast("long"),
        (F.col("sy") / F.lit(n)).alias("mean_admissions"),
        slope.alias("trend_per_month"),
        forecast.alias("forecast_admissions"),
    )
