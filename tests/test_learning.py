"""Model laws: k-means fixed point, anomaly-model quality, forecast shape."""

import math

from frostline.operators import learning, state
from frostline.sources.tables import read_table
from frostline.session import work_path


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pos = sorted(s for s, y in pairs if y)
    neg = sorted(s for s, y in pairs if not y)
    import bisect

    total = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


def test_lane_clustering_laws(spark, sf001):
    st = state.container_state(read_table(spark, sf001, "raw_readings"))
    rows = learning.lane_clustering(st, k=5).collect()
    points = {
        r.container_id: (r.current_gps_lat, r.current_gps_lon)
        for r in st.collect()
        if r.current_gps_lat is not None and r.current_gps_lon is not None
    }
    assert {r.container_id for r in rows} == set(points)
    centres = {r.cluster: (r.center_lat, r.center_lon) for r in rows}
    assert sorted(centres) == list(range(5))
    for c, (a, b) in centres.items():
        members = [points[r.container_id] for r in rows if r.cluster == c]
        assert members
        assert math.isclose(a, sum(p[0] for p in members) / len(members), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(b, sum(p[1] for p in members) / len(members), rel_tol=1e-9, abs_tol=1e-9)
    for r in rows:
        p = points[r.container_id]
        d = {c: (p[0] - a) ** 2 + (p[1] - b) ** 2 for c, (a, b) in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_training_rows_per_task_do_not_grow_with_the_files(spark, sf001):
    raw = read_table(spark, sf001, "raw_readings").coalesce(1)
    features = learning.anomaly_features(raw, read_table(spark, sf001, "spoilage_reference"))
    labelled = features.where("anomaly is not null").count()
    spread = learning._training_rows(features, rows_per_task=labelled // 5)
    sizes = spread.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == labelled
    assert max(sizes) <= labelled // 5 + 1


def test_anomaly_model_quality(spark, sf001):
    raw = read_table(spark, sf001, "raw_readings")
    rules = read_table(spark, sf001, "spoilage_reference")
    path = work_path(spark, "anomaly_model")
    scored = learning.anomaly_flag_model(raw, rules, path)
    assert scored.count() == raw.where("temperature_c is not null").count()
    labelled = (
        scored.join(raw.select("reading_id", "timestamp", "container_id", "anomaly").dropDuplicates(), ["reading_id", "timestamp", "container_id"])
        .where("anomaly is not null")
        .select("anomaly_score", "anomaly")
        .collect()
    )
    assert all(0.0 <= s <= 1.0 for s, _ in labelled)
    assert _auc([(s, y) for s, y in labelled]) >= 0.68


def test_forecast_shape(spark, sf001):
    raw = read_table(spark, sf001, "raw_readings")
    fc = learning.temperature_forecast(raw)
    n = raw.where("container_id is not null and timestamp is not null and temperature_c between -60 and 80").select("container_id").distinct().count()
    assert fc.count() == 24 * n
    assert fc.where("forecast_temperature_c is null").count() == 0


def test_forecast_beats_last_value_on_held_out_day(spark, sf001):
    from pyspark.sql import functions as F

    from frostline.functions.timecols import utc_hour_start

    raw = read_table(spark, sf001, "raw_readings").where(
        "container_id is not null and timestamp is not null and temperature_c between -60 and 80"
    )
    last = raw.groupBy("container_id").agg(F.max("timestamp").alias("last_ts"))
    cut = F.col("last_ts") - F.expr("INTERVAL 24 HOURS")
    rows = raw.join(last, "container_id")
    history = rows.where(F.col("timestamp") <= cut).drop("last_ts")
    actual = (
        rows.where(F.col("timestamp") > cut)
        .groupBy("container_id", utc_hour_start(F.col("timestamp")).alias("forecast_hour"))
        .agg(F.avg("temperature_c").alias("actual"))
    )
    naive = history.groupBy("container_id").agg(F.max_by("temperature_c", "timestamp").alias("naive"))
    scored = learning.temperature_forecast(history).join(actual, ["container_id", "forecast_hour"]).join(naive, "container_id")
    err = scored.agg(
        F.avg(F.abs(F.col("forecast_temperature_c") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
    ).first()
    assert err.model < err.naive


def test_anomaly_model_on_held_out_readings(spark, sf001):
    from pyspark.sql import functions as F

    raw = read_table(spark, sf001, "raw_readings")
    feats = learning.anomaly_features(raw, read_table(spark, sf001, "spoilage_reference"))
    fold = F.abs(F.hash("container_id", "timestamp", "reading_id", "temperature_c")) % 10
    train, test = feats.where(fold < 7), feats.where((fold >= 7) & F.col("anomaly").isNotNull())
    model = learning.fit_anomaly_model(train)
    scored = model.transform(test).select(
        F.element_at(learning.vector_to_array(F.col("probability")), 2).alias("s"), "anomaly"
    )
    assert _auc([(r.s, r.anomaly) for r in scored.collect()]) >= 0.68
