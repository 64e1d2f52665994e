"""Plan shape: built-in expressions only, no single-partition exchange, pruned scans."""

import io
from contextlib import redirect_stdout

import pytest

from velotrace import jobs
from velotrace.plans.trips import TripJob
from velotrace.sources import routes, zones
from velotrace.tables import load

HEAVY = ("clean_trips", "vehicles_by_neighborhood", "trip_ids", "neighborhood_od", "ingest_snapshots",
         "route_lines", "fleet_availability")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", HEAVY)
def test_no_python_and_no_single_partition(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.daily_active_vehicles(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<provider:string,bike_id:string,epoch_s:bigint>" in text


def test_dedupe_spreads_placeholder_ids_over_polls(spark, data_root):
    text = plan_text(jobs.dedupe_polls(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(provider" in text and "epoch_s" in text.split("hashpartitioning(")[1].split(")")[0]


def test_trip_window_shares_one_sort(spark, data_root):
    df = jobs.movement_flags(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    lines = [ln.strip(" +-:") for ln in text.splitlines()]
    windows = [i for i, ln in enumerate(lines) if ln.startswith("Window")]
    exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange")]
    assert len(windows) == 2 and len(exchanges) == 2
    between = lines[windows[-1] + 1:exchanges[0]]
    assert sum(ln.startswith("Sort") for ln in between) == 1


def test_router_answers_are_parsed_once(spark, data_root):
    responses = load(spark, f"{data_root}/sf0.001", "route_responses")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan(routes.route_tracks(responses)).count("from_xml(") == 1
    assert plan(routes.route_details(responses)).count("parsejson") == 1
    job = TripJob(load(spark, f"{data_root}/sf0.001", "observations"),
                  zones.polygon_scan(load(spark, f"{data_root}/sf0.001", "zone_features")), responses)
    assert "from_xml(" not in plan(job.route_lines) and "parsejson" not in plan(job.routed)
