"""Each job against its reference SQL in DuckDB, on a regular and an odd
data folder (the odd one has nulls, repeated rows and repeated keys)."""

import pytest

from tests.compare import assert_same_rows, reference_rows
from tests.conftest import duck
from urbanflow.plans import bus, bus_sql, metro, metro_sql, taxi, taxi_sql

CASES = [
    ("read_card_taps", metro.read_card_taps, metro_sql.CARD_TAPS_SQL),
    ("metro_trips", metro.metro_trips, metro_sql.METRO_TRIPS_SQL),
    ("read_stations", metro.read_stations, metro_sql.STATIONS_SQL),
    ("read_paths", metro.read_paths, metro_sql.PATHS_SQL),
    ("read_link_times", metro.read_link_times, metro_sql.LINKS_SQL),
    ("read_headways", metro.read_headways, metro_sql.HEADWAYS_SQL),
    ("station_sections", metro.station_sections, metro_sql.STATION_SECTIONS_SQL),
    ("station_boarding_waits", metro.station_boarding_waits, metro_sql.BOARDING_WAITS_SQL),
    ("gate_events", metro.gate_events, metro_sql.GATE_EVENTS_SQL),
    ("metro_throughput", metro.metro_throughput, metro_sql.METRO_THROUGHPUT_SQL),
    ("metro_timelines", metro.metro_timelines, metro_sql.METRO_TIMELINES_SQL),
    ("metro_timelines_no_repeat_cost", metro.metro_timelines_no_repeat_cost, metro_sql.METRO_TIMELINES_NO_REPEAT_COST_SQL),
    ("waiting_rows", metro.waiting_rows, metro_sql.WAITING_ROWS_SQL),
    ("metro_load", metro.metro_load, metro_sql.METRO_LOAD_SQL),
    ("merge_station_load", metro.merge_station_load, metro_sql.METRO_LOAD_SQL),
    ("card_daily_trips", metro.card_daily_trips, metro_sql.CARD_DAILY_TRIPS_SQL),
    ("metro_od_matrix", metro.metro_od_matrix, metro_sql.METRO_OD_MATRIX_SQL),
    ("metro_trip_durations", metro.metro_trip_durations, metro_sql.METRO_TRIP_DURATIONS_SQL),
    ("read_bus_events", bus.read_bus_events, bus_sql.BUS_EVENTS_SQL),
    ("read_route_stops", bus.read_route_stops, bus_sql.ROUTE_STOPS_SQL),
    ("bus_runs", bus.bus_runs, bus_sql.BUS_RUNS_SQL),
    ("bus_runs_first_arrival", bus.bus_runs_first_arrival, bus_sql.BUS_RUNS_FIRST_ARRIVAL_SQL),
    ("bus_link_time_stats", bus.bus_link_time_stats, bus_sql.BUS_LINK_TIME_STATS_SQL),
    ("bus_dwell_times", bus.bus_dwell_times, bus_sql.BUS_DWELL_TIMES_SQL),
    ("bus_observed_headways", bus.bus_observed_headways, bus_sql.BUS_OBSERVED_HEADWAYS_SQL),
    ("read_taxi_pings", taxi.read_taxi_pings, taxi_sql.TAXI_PINGS_SQL),
    ("taxi_trajectories", taxi.taxi_trajectories, taxi_sql.TAXI_TRAJECTORIES_SQL),
    ("taxi_idle_pings", taxi.taxi_idle_pings, taxi_sql.TAXI_IDLE_PINGS_SQL),
    ("taxi_segments", taxi.taxi_segments, taxi_sql.TAXI_SEGMENTS_SQL),
    ("taxi_segments_absolute_slots", taxi.taxi_segments_absolute_slots, taxi_sql.TAXI_SEGMENTS_ABSOLUTE_SLOTS_SQL),
    ("taxi_segments_previous_anchor", taxi.taxi_segments_previous_anchor, taxi_sql.TAXI_SEGMENTS_PREVIOUS_ANCHOR_SQL),
    ("taxi_grid", taxi.taxi_grid, taxi_sql.TAXI_GRID_SQL),
    ("taxi_fleet_vacancy", taxi.taxi_fleet_vacancy, taxi_sql.TAXI_FLEET_VACANCY_SQL),
    ("taxi_shifts", taxi.taxi_shifts, taxi_sql.TAXI_SHIFTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, dataset, name, job, sql):
    data_dir = request.getfixturevalue(dataset)
    expected = reference_rows(duck(data_dir), sql)
    assert_same_rows(job(spark, data_dir), expected)
