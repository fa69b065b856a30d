from pyspark.sql import functions as F

from urbanflow.plans.models import (
    TRAIN_DAYS,
    bus_run_time_model,
    expected_pickups,
    expected_seconds,
    learnt_weight,
    pickup_rates,
    taxi_pickup_forecast,
    with_medians,
)
from urbanflow.session import output_path


def hourly(spark, counts):
    """``counts``: cell, hour of day and pick-ups on each training day."""
    rows = [(cell, 0, day, hod, n) for cell, hod, per_day in counts for day, n in zip(TRAIN_DAYS, per_day)]
    return spark.createDataFrame(rows, "lon_index int, lat_index int, day string, hod int, pickups long")


def test_rates_fill_hours_without_pickups(spark):
    rates = pickup_rates(hourly(spark, [(1, 8, (6, 2)), (2, 9, (4, 0))]), TRAIN_DAYS)
    found = {(r.lon_index, r.hod): (r.own, round(r.shaped, 6)) for r in rates.collect()}
    assert len(found) == 48
    assert found[1, 8] == (4.0, round(4 * 8 / 12, 6))
    assert found[1, 9] == (0.0, round(4 * 4 / 12, 6))
    assert found[2, 3] == (0.0, 0.0)


def test_forecast_is_the_median_count(spark):
    rates = spark.createDataFrame([(0.0,), (0.69,), (0.7,), (1.6,), (1.7,), (10.0,)], "own double")
    found = rates.withColumn("shaped", F.lit(0.0)).select(expected_pickups(1.0).alias("n")).collect()
    assert [r.n for r in found] == [0, 0, 1, 1, 2, 10]


def test_cells_with_hours_of_their_own_are_forecast_from_them(spark):
    assert learnt_weight(hourly(spark, [(1, 8, (20, 20)), (2, 17, (20, 20))])) == 1.0
    assert learnt_weight(hourly(spark, []).limit(0)) == 0.0


def test_run_times_lean_on_the_link_where_an_hour_has_few_runs(spark):
    schema = "route_id string, direction int, link int, hour int, seconds long"
    train = spark.createDataFrame([("1", 1, 1, 8, 100), ("1", 1, 1, 9, 40), ("1", 1, 1, 9, 60)], schema)
    rows = spark.createDataFrame([("1", 1, 1, 8, 0), ("1", 1, 1, 7, 0), ("2", 1, 1, 8, 0)], schema)
    found = with_medians(rows, train).select("route_id", "hour", expected_seconds(0), expected_seconds(1)).collect()
    assert sorted(map(tuple, found)) == [("1", 7, 60.0, 60.0), ("1", 8, 100.0, 80.0), ("2", 8, 60.0, 60.0)]


def test_models_beat_their_baselines(spark, sf001):
    for job in (bus_run_time_model, taxi_pickup_forecast):
        job(spark, sf001)
        errors = spark.read.parquet(output_path(spark, f"{job.__name__}_metrics")).first()
        assert errors.test_rows and errors.model_mae <= errors.baseline_mae
