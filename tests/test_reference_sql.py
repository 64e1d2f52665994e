"""Queries against independent DuckDB formulations over the sf0.01 tables."""

import pytest

from tests.compare import assert_same
from velotrace import jobs
from velotrace.operators import reference_sql as ops_sql

CASES = {
    "dedupe_polls": ops_sql.DEDUPED,
    "movement_flags": ops_sql.MOVEMENT_FLAGS,
    "trip_endpoints": ops_sql.TRIP_ENDPOINTS,
    "infer_trips": ops_sql.INFER_TRIPS,
    "vehicle_idle_time": ops_sql.VEHICLE_IDLE_TIME,
    "trip_ids": ops_sql.TRIP_IDS,
    "service_area_filter": ops_sql.SERVICE_AREA_FILTER,
    "join_neighborhood": ops_sql.JOIN_NEIGHBORHOOD,
    "join_ward": ops_sql.JOIN_WARD,
    "battery_fraction": ops_sql.BATTERY_FRACTION,
    "charge_detection": ops_sql.CHARGE_DETECTION,
    "trip_duration": ops_sql.TRIP_DURATION,
    "trip_type": ops_sql.TRIP_TYPE,
    "epoch_to_timestamp": ops_sql.EPOCH_TO_TIMESTAMP,
    "daily_active_vehicles": ops_sql.DAILY_ACTIVE_VEHICLES,
    "fleet_availability": ops_sql.FLEET_AVAILABILITY,
    "arrival_latency": ops_sql.ARRIVAL_LATENCY,
    "id_generation_filter": ops_sql.ID_GENERATION_FILTER,
    "validate_observations": ops_sql.VALIDATE_OBSERVATIONS,
    "vehicles_by_neighborhood": ops_sql.VEHICLES_BY_NEIGHBORHOOD,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    n = assert_same(getattr(jobs, name)(spark, tables), CASES[name], tables)
    assert n > 0
