"""Forecasting jobs trained on the first two days and judged on the third.

Both are fitted with Spark aggregates, medians of run times and rates of
pick-ups, whose blend is learnt by predicting one training day from the other. Each job writes its test error next
to the baseline's into a metrics table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.functions.timefmt import floor_hour
from urbanflow.plans import bus, taxi
from urbanflow.session import fresh_path, output_path

TRAIN_DAYS = ("2026-03-05", "2026-03-06")
TEST_DAY = "2026-03-07"


def _write_metrics(spark, name, scored: DataFrame, truth: str, pred: str, base: str) -> None:
    m = scored.agg(
        F.avg(F.abs(F.col(pred) - F.col(truth))).alias("model_mae"),
        F.avg(F.abs(F.col(base) - F.col(truth))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    m.write.mode("overwrite").parquet(output_path(spark, f"{name}_metrics"))


LINK = ["route_id", "direction", "link"]
#: How many runs of an hour the median of the whole link counts for.
LINK_RUNS = (0, 1, 3, 10, 30, 100)


def with_medians(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with the median run times of ``train``: ``in_hour`` over ``n``
    runs of the same link and hour, and ``on_link``, or that of all runs for a
    link without any."""
    in_hour = train.groupBy(*LINK, "hour").agg(F.median("seconds").alias("in_hour"), F.count("*").alias("n"))
    on_link = train.groupBy(*LINK).agg(F.median("seconds").alias("on_link"))
    overall = train.agg(F.median("seconds")).first()[0]  # one number
    found = rows.join(in_hour, [*LINK, "hour"], "left").join(on_link, LINK, "left")
    return found.withColumn("on_link", F.coalesce("on_link", F.lit(overall).cast("double")))


def expected_seconds(link_runs: int) -> Column:
    blend = (F.col("n") * F.col("in_hour") + link_runs * F.col("on_link")) / (F.col("n") + link_runs)
    return F.when(F.col("n").isNull(), F.col("on_link")).otherwise(blend)


def learnt_link_runs(train: DataFrame) -> int:
    """The choice with the least error when each training day is predicted from the others."""
    errors = []
    for day in TRAIN_DAYS:
        rows = with_medians(train.where(F.col("day") == day), train.where(F.col("day") != day))
        errors.append(rows.select(*(F.abs(expected_seconds(k) - F.col("seconds")).alias(f"e{k}") for k in LINK_RUNS)))
    total = reduce(DataFrame.union, errors).agg(*(F.sum(f"e{k}") for k in LINK_RUNS)).first()
    return min(zip((e or 0.0 for e in total), LINK_RUNS))[1]


def bus_run_time_model(spark, data_dir) -> DataFrame:
    """Predict run seconds from route, direction, link and departure hour.

    The median of the link in that hour is drawn towards the link's median over
    the day, the more so the fewer runs it rests on; how much is learnt on the
    training days alone. The error is written next to that of the baseline, the
    plain median of the finest key seen in training."""
    path = fresh_path(spark, "bus-runs")
    runs = bus.compute_runs(spark, data_dir).dropDuplicates(["arrive_event_id"])
    runs.withColumn("hour", F.hour("depart_ts")).withColumn("day", F.to_date("depart_ts").cast("string")).write.parquet(path)
    runs = spark.read.parquet(path)
    train = runs.where(F.col("day").isin(*TRAIN_DAYS))
    scored = with_medians(runs.where(F.col("day") == TEST_DAY), train)
    scored = scored.withColumns({"predicted_s": expected_seconds(learnt_link_runs(train)), "baseline_s": expected_seconds(0)})
    _write_metrics(spark, "bus_run_time_model", scored, "seconds", "predicted_s", "baseline_s")
    return scored.select("arrive_event_id", "seconds", "predicted_s")


#: How far a forecast may lean on the cell's own count in that hour of day.
OWN_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
CELL = ["lon_index", "lat_index"]


def pickup_rates(hourly: DataFrame, days: tuple[str, ...]) -> DataFrame:
    """For each cell seen on ``days`` and hour of day: ``own``, its mean
    pick-ups in that hour, and ``shaped``, its daily mean spread over the day
    as all cells together are."""
    seen = hourly.where(F.col("day").isin(*days))
    own = seen.groupBy(*CELL, "hod").agg((F.sum("pickups") / len(days)).alias("own"))
    daily = seen.groupBy(*CELL).agg((F.sum("pickups") / len(days)).alias("daily"))
    share = seen.groupBy("hod").agg(F.sum("pickups").alias("n"))
    share = share.select("hod", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    hours = daily.withColumn("hod", F.explode(F.sequence(F.lit(0), F.lit(23))))
    rates = hours.join(F.broadcast(share), "hod", "left").join(own, [*CELL, "hod"], "left")
    shaped = F.coalesce(F.col("daily") * F.col("share"), F.lit(0.0))
    return rates.select(*CELL, "hod", F.coalesce("own", F.lit(0.0)).alias("own"), shaped.alias("shaped"))


def expected_pickups(weight: float) -> Column:
    """Median of a Poisson count at the blended rate, which has the least
    absolute error."""
    rate = weight * F.col("own") + (1 - weight) * F.col("shaped")
    return F.when(rate > 0, F.greatest(F.floor(rate + 1 / 3 - 0.02 / rate), F.lit(0))).otherwise(0).cast("double")


def learnt_weight(hourly: DataFrame) -> float:
    """The weight with the least error when each training day is forecast from the others."""
    errors = []
    for day in TRAIN_DAYS:
        truth = hourly.where(F.col("day") == day).select(*CELL, "hod", "pickups")
        rates = pickup_rates(hourly, tuple(d for d in TRAIN_DAYS if d != day))
        both = rates.join(truth, [*CELL, "hod"], "full").fillna(0, ["own", "shaped", "pickups"])
        errors.append(both.select(*(F.abs(expected_pickups(w) - F.col("pickups")).alias(f"e{i}") for i, w in enumerate(OWN_WEIGHTS))))
    total = reduce(DataFrame.union, errors).agg(*(F.sum(f"e{i}") for i in range(len(OWN_WEIGHTS)))).first()
    return min(zip((e or 0.0 for e in total), OWN_WEIGHTS))[1]


def taxi_pickup_forecast(spark, data_dir) -> DataFrame:
    """Forecast pick-ups per cell and hour of the test day.

    A cell's rate blends its own count in that hour of day with its daily
    count spread like the whole city's; the blend is learnt on the training
    days alone. The error is written next to that of the baseline, the plain
    mean of the same cell and hour of day."""
    grid = taxi.compute_grid(spark, data_dir)
    hourly = grid.groupBy(*CELL, floor_hour(F.col("bucket")).alias("hour")).agg(F.sum("pickups").cast("long").alias("pickups"))
    path = fresh_path(spark, "hourly-pickups")
    hourly.withColumn("day", F.to_date("hour").cast("string")).withColumn("hod", F.hour("hour")).write.parquet(path)
    hourly = spark.read.parquet(path)
    cells = hourly.where(F.col("pickups") > 0).select(*CELL).distinct()
    start = F.lit(f"{TEST_DAY} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{TEST_DAY} 23:00:00").cast("timestamp_ntz")
    hours = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour")
    test = cells.select(*CELL, hours).withColumn("hod", F.hour("hour"))
    truth = hourly.where(F.col("day") == TEST_DAY).select(*CELL, "hour", "pickups")
    scored = (
        test.join(truth, [*CELL, "hour"], "left")
        .join(pickup_rates(hourly, TRAIN_DAYS), [*CELL, "hod"], "left")
        .fillna(0, ["pickups", "own", "shaped"])
        .select(*CELL, "hour", "pickups", expected_pickups(learnt_weight(hourly)).alias("predicted"), F.col("own").alias("baseline"))
    )
    _write_metrics(spark, "taxi_pickup_forecast", scored, "pickups", "predicted", "baseline")
    return scored.drop("baseline")
