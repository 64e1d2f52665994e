"""Point-in-polygon cases: inside, edge, vertex, hole, concave notch, overlaps (shapes are invented)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.operators.spatial import ZoneLayer

SQUARE = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
          [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
HOLE_PARK = [[[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
L_SHAPE = [[[5.0, 0.0], [8.0, 0.0], [8.0, 3.0], [7.0, 3.0], [7.0, 1.0], [5.0, 1.0], [5.0, 0.0]]]
OVERLAP = [[[3.0, 3.0], [6.0, 3.0], [6.0, 6.0], [3.0, 6.0], [3.0, 3.0]]]


def layer(spark, cell_deg):
    rows = [("b_square", SQUARE), ("a_park", HOLE_PARK), ("l_shape", L_SHAPE), ("c_overlap", OVERLAP)]
    return ZoneLayer(spark.createDataFrame(rows, "label string, rings array<array<array<double>>>"), cell_deg)


POINTS = [
    (0.5, 0.5, "b_square"),      # inside the outer ring
    (4.0, 2.0, None),            # on an edge
    (4.0, 4.0, "c_overlap"),     # on a vertex of the square, inside the overlapping zone
    (0.0, 0.0, None),            # on a vertex of the square only
    (1.5, 1.5, "a_park"),        # in the hole, which is its own feature
    (2.0, 1.5, None),            # on the hole's edge (both the square and the park exclude it)
    (6.0, 2.0, None),            # in the notch of the concave shape
    (7.5, 2.0, "l_shape"),       # in the arm of the concave shape
    (3.5, 3.5, "b_square"),      # in two zones: the smallest label wins
    (9.0, 9.0, None),            # outside everything
    (None, 1.0, None),           # missing coordinate
]


@pytest.mark.parametrize("cell_deg", [8.0, 0.5, 1 / 16])
def test_labels_in_cells_of_any_size(spark, cell_deg):
    zones = layer(spark, cell_deg)
    pts = spark.createDataFrame([(x, y) for x, y, _ in POINTS], "x double, y double")
    want = {(x, y): z for x, y, z in POINTS}
    assert {(r.x, r.y): r.zone for r in zones.label(pts, "x", "y", "zone").collect()} == want
    assert {(r.x, r.y): r.hit for r in zones.contains(pts, "x", "y", "hit").collect()} == {k: z is not None for k, z in want.items()}


def test_cells_answer_as_testing_every_edge(spark):
    """Stars with many thin corners, and points on a lattice that meets their edges and vertices."""
    draw = random.Random(3)
    stars = []
    for i in range(12):
        x, y, n = draw.uniform(-1, 1), draw.uniform(-1, 1), draw.randint(3, 40)
        ring = [[round(x + r * math.cos(2 * math.pi * k / n), 2), round(y + r * math.sin(2 * math.pi * k / n), 2)]
                for k in range(n) for r in [draw.choice((0.05, 0.3, 0.6))]]
        stars.append((f"star{i:02}", [ring + ring[:1]]))
    polygons = spark.createDataFrame(stars, "label string, rings array<array<array<double>>>")
    points = spark.range(-80, 81).selectExpr("id / 50.0D as x").crossJoin(spark.range(-80, 81).selectExpr("id / 50.0D as y"))
    pairs = points.crossJoin(polygons).where(geo.strictly_inside(geo.ring_edges(F.col("rings")), "x", "y"))
    want = {(r.x, r.y): r.label for r in pairs.groupBy("x", "y").agg(F.min("label").alias("label")).collect()}
    got = ZoneLayer(polygons, 1 / 32).label(points, "x", "y", "label").where("label is not null").collect()
    assert {(r.x, r.y): r.label for r in got} == want and len(want) > 1000


def test_a_layer_without_polygons(spark):
    none = ZoneLayer(spark.createDataFrame([], "label string, rings array<array<array<double>>>"))
    point = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert none.label(none.contains(point, "x", "y", "hit"), "x", "y", "label").first()[2:] == (False, None)
