"""Point-in-zone lookups against polygon layers of any size.

Spark cuts every polygon into the cells of a fixed grid and stores them once: a cell that no edge comes
near lies wholly inside the polygon and needs no further test, or wholly outside and is left
out. Every other cell keeps the edges of its own row of cells that aren't left of it; a ray from
a point of the cell towards +x can meet no others. Points then meet the zones of
their cell in an equi-join with at most one match each. Its plan is left to Spark, which
sends a city's cells to every task and shuffles by cell for larger layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.session import fresh_dir

# Cells are squares of this many degrees, about 200 m. A power of two, so that a coordinate's cell is exact.
CELL_DEG = 1 / 512
_CELL = ("_cx", "_cy")


def cell_of(x: Column | str, cell_deg: float = CELL_DEG) -> Column:
    """The number of the cell row or column that a coordinate lies in; null for anything that is no coordinate."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when((x >= -360) & (x <= 360), F.floor(x / F.lit(cell_deg)).cast("int"))


def zone_cells(polygons: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """``_cx, _cy, zones``: for each cell that polygons reach into, their labels and what decides about a point of it."""
    edge = F.struct("e.*", cell_of("e.xlo", cell_deg).alias("first"), cell_of("e.xhi", cell_deg).alias("last"))
    rows = (
        polygons.withColumn("zone", F.monotonically_increasing_id())
        .select("zone", "label", F.explode(geo.ring_edges(F.col("rings"))).alias("e"))
        .withColumn("_cy", F.explode(F.sequence(cell_of("e.ylo", cell_deg), cell_of("e.yhi", cell_deg))))
        .groupBy("zone", "label", "_cy").agg(F.collect_list(edge).alias("edges"))
    )
    cells = rows.withColumn("_cx", F.explode(F.sequence(
        F.array_min("edges.first"), F.array_max("edges.last"))))
    near = F.exists("edges", lambda e: F.col("_cx").between(e["first"], e["last"]))
    middle = [(F.col(c) + 0.5) * F.lit(cell_deg) for c in _CELL]
    to_test = F.transform(F.filter("edges", lambda e: e["last"] >= F.col("_cx")), lambda e: F.struct(*[e[n].alias(n) for n in geo.EDGE_FIELDS]))
    zone = F.struct("label", (~near).alias("whole"), F.when(near, to_test).otherwise(F.slice(to_test, 1, 0)).alias("edges"))
    return (cells.where(near | geo.strictly_inside(F.col("edges"), *middle)).select(*_CELL, zone.alias("zone"))
            .groupBy(*_CELL).agg(F.collect_list("zone").alias("_zones")))


class ZoneLayer:
    """One polygon layer (``label`` and ``rings``), ready for point lookups."""

    def __init__(self, polygons: DataFrame, cell_deg: float = CELL_DEG):
        self.polygons = polygons.select("label", "rings")
        self.cell_deg = cell_deg

    @cached_property
    def cells(self) -> DataFrame:
        """The layer's cells, computed once and stored in the shared folder."""
        cells = zone_cells(self.polygons, self.cell_deg)
        path = fresh_dir(cells.sparkSession, "zone-cells")
        cells.write.parquet(path)
        return cells.sparkSession.read.schema(cells.schema).parquet(path)

    def _containing(self, df: DataFrame, x: str, y: str, out: str, answer) -> DataFrame:
        placed = df.withColumns({"_cx": cell_of(x, self.cell_deg), "_cy": cell_of(y, self.cell_deg)})
        inside = F.filter("_zones", lambda z: z["whole"] | geo.strictly_inside(z["edges"], x, y))
        return placed.join(self.cells, list(_CELL), "left").withColumn(out, answer(inside)).drop(*_CELL, "_zones")

    def label(self, df: DataFrame, x: str, y: str, out: str) -> DataFrame:
        """Add ``out``: the smallest label of the polygons strictly containing (x, y), else null."""
        return self._containing(df, x, y, out, lambda found: F.array_min(F.transform(found, lambda z: z["label"])))

    def contains(self, df: DataFrame, x: str, y: str, out: str) -> DataFrame:
        """Add boolean ``out``: the point lies strictly inside some polygon of the layer."""
        return self._containing(df, x, y, out, lambda found: F.coalesce(F.size(found) > 0, F.lit(False)))
