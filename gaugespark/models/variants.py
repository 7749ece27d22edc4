"""Classify a point's instrument type (variant) from its readings alone."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, percentile, when

from gaugespark.functions import is_finite
from gaugespark.operators import catalog
from gaugespark.scaling.lineage import materialize
from gaugespark.sources.tables import Telemetry

# Hold out one in N objects with all their points, to prevent train/test leakage between primary and backup sensors.
_HOLDOUT_MODULUS = 5


def extract_reading_features(samples: DataFrame, min_readings: int) -> DataFrame:
    """Compute per-point features: value quantiles, spread, skew, resolution and day/night contrast."""
    # Pre-aggregate values into 0.5 percent bins, which keeps the rows per point small at any sampling frequency.
    value_bins = (
        samples.filter(is_finite("value"))
        .groupBy(
            "point_id",
            expr("rint(sign(value) * log1p(abs(value)) * 200) / 200 AS level"),
        )
        .agg(
            count("*").alias("copies"),
            expr("count_if(value = 0) AS zeros"),
            expr("count_if(rint(value * 10) / 10 = value) AS one_decimal"),
            expr("count_if(rint(value * 100) / 100 = value) AS two_decimals"),
            expr("count_if(hour(ts) BETWEEN 9 AND 17) AS by_day"),
        )
    )
    day_level = expr("try_divide(sum(level * by_day), sum(by_day))")
    night_level = expr(
        "try_divide(sum(level * (copies - by_day)), sum(copies - by_day))"
    )
    point_stats = value_bins.groupBy("point_id").agg(
        F.sum("copies").alias("readings"),
        percentile("level", [0.05, 0.25, 0.5, 0.75, 0.95], col("copies")).alias("q"),
        *(
            (F.sum(name) / F.sum("copies")).alias(name)
            for name in ("zeros", "one_decimal", "two_decimals")
        ),
        (day_level - night_level).alias("contrast"),
    )
    return point_stats.filter(col("readings") >= min_readings).selectExpr(
        "point_id",
        "q[0] AS low",
        "q[2] AS middle",
        "q[4] AS high",
        "q[3] - q[1] AS spread",
        "coalesce(try_divide(q[4] - q[2], q[4] - q[0]), 0.5) AS skew",
        "zeros",
        "one_decimal",
        "two_decimals",
        "coalesce(contrast, 0) AS contrast",
    )


def classify_variants(
    telemetry: Telemetry, min_readings: int = 20, seed: int = 0
) -> DataFrame:
    """Predict a variant for every point that has an object and enough readings, using a random forest.

    ``subset`` marks each row as ``train``, held-out ``test`` or ``unlabelled``.
    Predictions are null if there are no training rows.
    """
    features = extract_reading_features(telemetry.samples, min_readings)
    subset = when(isnull("variant_id"), "unlabelled").when(
        col("object_id") % _HOLDOUT_MODULUS == 0, "test"
    )
    labels = catalog.point_mtypes(telemetry).select(
        "point_id", subset.otherwise("train").alias("subset"), "variant_id"
    )
    assembler = VectorAssembler(
        inputCols=features.drop("point_id").columns, outputCol="features"
    )
    points = assembler.transform(materialize(features.join(labels, "point_id")))

    training = points.filter("subset = 'train'")
    if training.isEmpty():
        return points.select(
            *labels.columns, lit(None).cast("long").alias("predicted_variant_id")
        )
    indexer = StringIndexer(inputCol="variant_id", outputCol="label").fit(training)
    variant_ids = lit([int(variant) for variant in indexer.labels]).cast("array<long>")
    # Disable bootstrapping so that every tree sees the few examples of rare classes.
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=8, maxBins=128, impurity="entropy", bootstrap=False
    )
    model = classifier.setSeed(seed).fit(indexer.transform(training))
    predicted = variant_ids[col("prediction").cast("int")]
    return model.transform(points).select(
        *labels.columns, predicted.alias("predicted_variant_id")
    )
