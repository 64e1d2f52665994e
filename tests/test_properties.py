"""Property tests: trip inference against a brute-force model on random made-up polls."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velotrace.operators.dedupe import dedupe_polls
from velotrace.operators.movement import infer_trips
from velotrace.operators.reports import origin_destination

SCHEMA = ("provider string, bike_id string, epoch_s bigint, lat double, lon double, battery string, "
          "is_reserved boolean, is_disabled boolean")
POSITIONS = [(45.0, -69.6), (45.01, -69.6), (45.0, -69.61), (None, -69.6), (None, None)]

polls = st.lists(
    st.tuples(st.sampled_from(["p", "q"]), st.sampled_from(["0", "7", "a", "A", "a "]),
              st.integers(0, 12).map(lambda k: k * 300), st.sampled_from(range(len(POSITIONS))),
              st.sampled_from([None, "", "5%", "50%"])),
    min_size=0, max_size=40)


def model(rows):
    """Trips by the definition: dedupe per poll (smallest position, then battery; nulls last),
    then each consecutive pair of a vehicle's polls whose position changed."""
    def key(r):
        lat, lon = POSITIONS[r[3]]
        return ((lat is None, lat or 0.0), (lon is None, lon or 0.0), (r[4] is None, r[4] or ""))

    best = {}
    for r in rows:
        k = (r[0], r[1], r[2])
        if k not in best or key(r) < key(best[k]):
            best[k] = r
    series = {}
    for (p, b, t), r in best.items():
        series.setdefault((p, b), []).append((t, POSITIONS[r[3]], r[4]))
    out = set()
    for (p, b), pts in series.items():
        pts.sort()
        for (t0, (la0, lo0), b0), (t1, (la1, lo1), b1) in zip(pts, pts[1:]):
            moved = la0 is None or la1 is None or lo0 is None or lo1 is None or la0 != la1 or lo0 != lo1
            if moved:
                out.add((p, b, t0, t1, la0, lo0, la1, lo1, b0, b1))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(polls)
def test_trips_match_the_definition(spark, rows):
    data = [(p, b, t, POSITIONS[i][0], POSITIONS[i][1], bat, False, False) for p, b, t, i, bat in rows]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = {tuple(r) for r in infer_trips(dedupe_polls(df)).drop("seq").collect()}
    assert got == model(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z", None]), st.sampled_from(["x", "y", None])), max_size=30))
def test_origin_shares_sum_to_one(spark, pairs):
    df = spark.createDataFrame([("p", a, b) for a, b in pairs], "provider string, s string, e string")
    od = origin_destination(df, "s", "e")
    for r in od.groupBy("s").agg(F.sum("percent").alias("t")).collect():
        assert abs(r.t - 1.0) < 1e-12
    assert od.agg(F.sum("count")).first()[0] in (None, sum(1 for a, b in pairs if a and b))
