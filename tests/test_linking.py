"""Id re-issue linking on made-up polls: links, rejections and one-to-one matching."""

import random
from collections import Counter

from velotrace.operators.linking import _sightings, candidate_groups, id_spans, link_rotated_ids

SCHEMA = "provider string, bike_id string, epoch_s bigint, lat double, lon double"


def sides(polls):
    spans = id_spans(polls)
    return _sightings(spans, "old", "last_s", "last_pos"), _sightings(spans, "new", "first_s", "first_pos")


def test_links_and_rejections(spark):
    rows = [
        ("p", "100", 0, 45.0, -69.6), ("p", "100", 300, 45.0, -69.6),         # old id, last seen at 300
        ("p", "zpA", 600, 45.0001, -69.6), ("p", "zpA", 900, 45.01, -69.6),   # appears 300 s later, ~11 m away
        ("p", "200", 0, 45.05, -69.5),                                        # old id
        ("p", "zpB", 5000, 45.05, -69.5),                                     # too late
        ("p", "300", 0, 45.08, -69.55),                                       # old id
        ("p", "zpC", 300, 45.09, -69.55),                                     # too far (~1.1 km)
        ("q", "zpD", 600, 45.0, -69.6),                                       # other provider
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    links = {(r.old_bike_id, r.new_bike_id) for r in link_rotated_ids(df).collect()}
    assert links == {("100", "zpA")}


def test_one_to_one_keeps_mutual_best(spark):
    rows = [
        ("p", "a", 0, 45.0, -69.6), ("p", "b", 100, 45.0, -69.6),
        ("p", "x", 200, 45.0, -69.6), ("p", "y", 700, 45.0, -69.6),
    ]
    links = {(r.old_bike_id, r.new_bike_id) for r in link_rotated_ids(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert ("b", "x") in links and ("a", "x") not in links


def test_vehicles_of_one_yard_are_all_linked(spark):
    """Forty vehicles at one spot get new ids: half return there, half a few metres off, and one more id appears."""
    yard = [("p", f"old{i:02}", t, 45.0, -69.6) for i in range(40) for t in (0, 300)]
    back = [("p", f"new{i:02}", t, 45.0, -69.6) for i in range(20) for t in (600, 3000)]
    moved = [("p", f"new{i:02}", t, 45.0 + i * 1e-6, -69.6) for i in range(20, 40) for t in (600, 3000)]
    late = [("p", "late", 900, 45.0, -69.6), ("q", "other", 600, 45.0, -69.6)]
    df = spark.createDataFrame(yard + back + moved + late, SCHEMA)
    links = link_rotated_ids(df).collect()
    assert {r.old_bike_id for r in links} == {f"old{i:02}" for i in range(40)}
    assert {r.new_bike_id for r in links} == {f"new{i:02}" for i in range(40)} and len(links) == 40
    groups = candidate_groups(*sides(df), 900, 50.0)
    assert groups.count() == 22  # not 40 x 41


def test_matching_equals_taking_the_closest_pair_first(spark):
    draw = random.Random(4)
    rows = [("p", f"{side}{i}", s, 45.0 + draw.randint(0, 4) * 1e-4, -69.6) for side, s0 in (("a", 0), ("b", 600)) for i in range(60)
            for s in [s0 + 300 * draw.randint(0, 1)]]
    df = spark.createDataFrame(rows, SCHEMA)
    free = {"old": Counter(), "new": Counter()}
    pairs = candidate_groups(*sides(df), 900, 30.0).collect()
    for r in pairs:
        free["old"][r.old], free["new"][r.new] = r.n_old, r.n_new
    want = Counter()
    for r in sorted(pairs, key=lambda r: (r.gap_s, r.distance_m, r.old, r.new)):
        n = min(free["old"][r.old], free["new"][r.new])
        free["old"][r.old] -= n
        free["new"][r.new] -= n
        want[r.gap_s, round(r.distance_m, 3)] += n
    links = link_rotated_ids(df, 900, 30.0).collect()
    assert Counter((r.gap_s, round(r.distance_m, 3)) for r in links) == +want
    assert len({r.old_bike_id for r in links}) == len({r.new_bike_id for r in links}) == len(links)
