"""Jobs on how well the metro serves its passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators import service as s
from urbanflow.operators.links import estimate_link_minutes, link_criticality
from urbanflow.plans import metro
from urbanflow.plans.network_checks import line_edges, network_edges


def metro_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when passengers arrived later than usual."""
    return s.arrival_delays(metro.boarded_trips(spark, data_dir))


def metro_train_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per train between neighbouring stations in each 5 minutes."""
    return s.train_crowding(metro.boarded_trips(spark, data_dir), metro.station_boarding_waits(spark, data_dir))


def intermodal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How passengers reach and leave metro stations by other modes."""
    return s.intermodal_transfers(metro.card_taps(spark, data_dir), metro.read_stations(spark, data_dir))


def metro_link_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many passengers the closure of each link would delay or cut off."""
    net, planned = metro.planned_trips(spark, data_dir)
    ends = planned.select(
        F.col("first_station").alias("from_station"), F.element_at("steps", -1)["station_id"].alias("to_station")
    )
    return link_criticality(ends, line_edges(net), network_edges(net))


def metro_link_time_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run minutes between neighbouring stations as passengers' journeys show
    them, next to the minutes in the link file."""
    net, planned = metro.planned_trips(spark, data_dir)
    stored = net.links.select("from_name", "to_name", F.col("minutes").alias("stored_minutes"))
    return estimate_link_minutes(planned).join(F.broadcast(stored), ["from_name", "to_name"], "left")
