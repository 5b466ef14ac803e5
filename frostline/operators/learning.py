"""Models over readings: shipping-lane clusters, an anomaly-flag model and a temperature forecast.

All three train and score with Spark: k-means and gradient-boosted trees from ``pyspark.ml``,
and the forecast from per-container aggregates. Only model parameters (k centres, tree
ensembles) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.timecols import MICROS_PER_HOUR, utc_hour_start
from frostline.operators.joins import bounded_broadcast
from frostline.operators.quality import DEFAULT_TEMPERATURE_LIMITS_C
from frostline.session import cut_lineage

# Lane clustering ----------------------------------------------------------------------------


def _assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Nearest centre (squared Euclidean distance in degrees).

    A point as near to its present cluster's centre as to any other stays, so every change of
    cluster lowers the sum of distances and refinement comes to an end; else the lower index wins.
    """
    present = F.col("cluster") if "cluster" in points.columns else F.lit(-1)
    dists = [
        F.struct(
            ((F.col("lat") - F.lit(a)) ** 2 + (F.col("lon") - F.lit(b)) ** 2).alias("d"),
            (present != i).alias("moves"),
            F.lit(i).alias("i"),
        )
        for i, (a, b) in enumerate(centres)
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    return points.withColumn("_near", best).select(
        "container_id", "lat", "lon", F.col("_near.i").alias("cluster"), F.col("_near.d").alias("d")
    )


def _means(assigned: DataFrame) -> dict[int, tuple[float, float]]:
    rows = assigned.groupBy("cluster").agg(F.avg("lat").alias("a"), F.avg("lon").alias("b")).collect()
    return {r.cluster: (r.a, r.b) for r in rows}


def lane_clustering(container_state: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means of containers' current positions; every centre is the mean of its members.

    ``pyspark.ml`` k-means (k-means|| seeding) gives the start; Lloyd rounds then run to a fixed
    point, so each container sits with its nearest centre and each centre is exactly its
    members' mean. A cluster left empty is reseeded with the point farthest from its centre.
    Each round is one distributed pass; only the k centres are collected.
    """
    spark = container_state.sparkSession
    points = container_state.where(
        F.col("current_gps_lat").isNotNull() & F.col("current_gps_lon").isNotNull()
    ).select(
        "container_id",
        F.col("current_gps_lat").alias("lat"),
        F.col("current_gps_lon").alias("lon"),
    )
    points = cut_lineage(points)
    distinct_points = points.select("lat", "lon").distinct().limit(k).count()
    if distinct_points == 0:
        return spark.createDataFrame(
            [], "container_id string, cluster int, center_lat double, center_lon double"
        )
    k_eff = min(k, distinct_points)
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k_eff, seed=seed, maxIter=50, tol=0.0).fit(features)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while len(centres) < k_eff:
        centres.append(centres[-1])
    assigned = _assign(points, centres)
    while True:
        means = _means(assigned)
        empty = [i for i in range(k_eff) if i not in means]
        if empty:
            far = assigned.orderBy(F.col("d").desc(), "container_id").limit(len(empty)).collect()
            for i, r in zip(empty, far):
                means[i] = (r.lat, r.lon)
        new_centres = [means[i] for i in range(k_eff)]
        reassigned = cut_lineage(_assign(assigned.drop("d"), new_centres))
        changed = (
            reassigned.alias("n")
            .join(assigned.alias("o"), "container_id")
            .where(F.col("n.cluster") != F.col("o.cluster"))
            .limit(1)
            .count()
        )
        assigned, centres = reassigned, new_centres
        if changed == 0 and not empty:
            break
    final = _means(assigned)
    centre_rows = spark.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in final.items()],
        "cluster int, center_lat double, center_lon double",
    )
    out = assigned.join(F.broadcast(centre_rows), "cluster").select(
        "container_id", F.col("cluster").cast("int").alias("cluster"), "center_lat", "center_lon"
    )
    return out


# Anomaly-flag model -------------------------------------------------------------------------

FEATURES = [
    "temperature_c",
    "humidity",
    "humidity_known",
    "temp_above_band",
    "temp_below_band",
    "humidity_outside_band",
    "has_rule",
    "temp_minus_container_mean",
    "humidity_minus_container_mean",
    "trial_fleet",
    "lat",
    "position_known",
]

#: About 100 MB of rows as the trees are trained on them.
TRAINING_ROWS_PER_TASK = 250_000


def anomaly_features(readings: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """Model features of every reading with a temperature; the row's own flag is not used.

    Container means come from one aggregation joined back on ``container_id``. The means are
    broadcast when the fleet is small enough (size-checked); otherwise the join shuffles, and
    adaptive execution splits the partition of a container that holds a large share of rows.
    """
    rules = bounded_broadcast(
        spoilage_reference.select(
            "commodity_type",
            "ideal_temp_min_c",
            "ideal_temp_max_c",
            "ideal_humidity_min_pct",
            "ideal_humidity_max_pct",
        )
    )
    rows = readings.where(F.col("temperature_c").isNotNull())
    means = bounded_broadcast(
        rows.groupBy("container_id").agg(
            F.avg("temperature_c").alias("_cmean_t"), F.avg("humidity_pct").alias("_cmean_h")
        )
    )
    t, h = F.col("temperature_c"), F.col("humidity_pct")
    zero = F.lit(0.0)
    return (
        rows.join(rules, "commodity_type", "left")
        .join(means, rows["container_id"].eqNullSafe(means["container_id"]), "left")
        .drop(means["container_id"])
        .select(
            "container_id",
            "timestamp",
            "reading_id",
            "temperature_c",
            "anomaly",
            F.coalesce(h, zero).alias("humidity"),
            h.isNotNull().cast("double").alias("humidity_known"),
            F.coalesce(F.greatest(zero, t - F.col("ideal_temp_max_c")), zero).alias("temp_above_band"),
            F.coalesce(F.greatest(zero, F.col("ideal_temp_min_c") - t), zero).alias("temp_below_band"),
            F.coalesce(
                F.greatest(zero, h - F.col("ideal_humidity_max_pct"), F.col("ideal_humidity_min_pct") - h),
                zero,
            ).alias("humidity_outside_band"),
            F.col("ideal_temp_max_c").isNotNull().cast("double").alias("has_rule"),
            F.coalesce(t - F.col("_cmean_t"), zero).alias("temp_minus_container_mean"),
            F.coalesce(h - F.col("_cmean_h"), zero).alias("humidity_minus_container_mean"),
            F.coalesce(F.col("container_id").rlike("^T[0-9]+$"), F.lit(False))
            .cast("double")
            .alias("trial_fleet"),
            F.coalesce(F.col("gps_lat"), zero).alias("lat"),
            F.col("gps_lat").isNotNull().cast("double").alias("position_known"),
        )
    )


def _training_rows(features: DataFrame, rows_per_task: int = TRAINING_ROWS_PER_TASK) -> DataFrame:
    """The labelled rows, in enough partitions for `rows_per_task`.

    Training keeps each partition in memory and reads it whole in every pass, and those of a large
    table grow with its files.
    """
    labelled = features.where(F.col("anomaly").isNotNull()).select(*FEATURES, F.col("anomaly").cast("double").alias("label"))
    tasks = -(-labelled.count() // rows_per_task)
    return labelled.repartition(tasks) if tasks > labelled.rdd.getNumPartitions() else labelled


def fit_anomaly_model(features: DataFrame, seed: int = 11) -> PipelineModel:
    """Gradient-boosted trees on the labelled rows (flag and temperature known)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(maxIter=20, maxDepth=5, seed=seed, labelCol="label"),
        ]
    )
    return pipeline.fit(_training_rows(features))


def score_anomalies(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of the anomaly flag for every reading, in [0, 1]."""
    scored = model.transform(features)
    return scored.select(
        "container_id",
        "timestamp",
        "reading_id",
        "temperature_c",
        vector_to_array(F.col("probability"))[1].alias("anomaly_score"),
    )


def anomaly_flag_model(
    readings: DataFrame, spoilage_reference: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled readings, store the fitted model at ``model_path``, score every reading."""
    features = anomaly_features(readings, spoilage_reference)
    model = fit_anomaly_model(features)
    model.write().overwrite().save(model_path)
    return score_anomalies(PipelineModel.load(model_path), features)


# Temperature forecast -----------------------------------------------------------------------

FORECAST_HOURS = 24
LEVEL_HOURS = 6
# Share of the recent departure from the long-run level kept per forecast hour.
REVERSION = 0.8


def temperature_forecast(
    readings: DataFrame, horizon_hours: int = FORECAST_HOURS, reversion: float = REVERSION
) -> DataFrame:
    """Hourly mean temperature of each container for the next ``horizon_hours`` hours.

    Reefer temperatures hold a set point with noise and spells away from it, so the forecast
    starts at the container's recent level (mean of its last few hourly means) and reverts
    geometrically to its long-run level (mean of all its hourly means). Sentinel and
    impossible temperatures (outside the range check's limits) are left out. Both levels are
    aggregates per container, so the job is one pass over the readings plus a small join.
    """
    t_lo, t_hi = DEFAULT_TEMPERATURE_LIMITS_C
    hourly = (
        readings.where(
            F.col("container_id").isNotNull()
            & F.col("timestamp").isNotNull()
            & F.col("temperature_c").between(t_lo, t_hi)
        )
        .withColumn("hour_start", utc_hour_start(F.col("timestamp")))
        .groupBy("container_id", "hour_start")
        .agg(F.avg("temperature_c").alias("t"))
    )
    last = hourly.groupBy("container_id").agg(F.max("hour_start").alias("last_hour"))
    age = (F.unix_micros("last_hour") - F.unix_micros("hour_start")) / F.lit(float(MICROS_PER_HOUR))
    levels = (
        hourly.join(last, "container_id")
        .groupBy("container_id", "last_hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("t").alias("long_run"),
            F.avg(F.when(age < F.lit(float(LEVEL_HOURS)), F.col("t"))).alias("recent"),
        )
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon_hours")
    out = levels.select("container_id", "last_hour", "n", "long_run", "recent", steps)
    keep = F.pow(F.lit(reversion), F.col("horizon_hours"))
    return out.select(
        "container_id",
        F.timestamp_micros(
            F.unix_micros("last_hour") + F.col("horizon_hours").cast("long") * F.lit(MICROS_PER_HOUR)
        ).alias("forecast_hour"),
        F.col("horizon_hours").cast("int").alias("horizon_hours"),
        (F.col("long_run") + (F.col("recent") - F.col("long_run")) * keep).alias(
            "forecast_temperature_c"
        ),
        F.col("n").alias("history_hours_used"),
    )
