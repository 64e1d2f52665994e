"""How many trips pass through each square of the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.functions import geo


def route_heatmap(lines: DataFrame, size_m: int = 100) -> DataFrame:
    """Trips per provider and square of ``size_m`` Web Mercator metres that their lines touch.

    ``lines`` has ``provider, trip_id, line`` with [lon, lat] points. A square holds its lower
    and left edges. A segment is cut at the columns of squares it crosses, and covers in
    each the squares between the heights where it enters and leaves. Lines with a point
    that has no place on the map are left out.
    """
    on_map = F.forall("line", lambda p: F.coalesce(p[0].between(-180, 180) & p[1].between(-85, 85), F.lit(False)))
    at = lambda p: F.struct((geo.mercator_x(p[0]) / size_m).alias("x"), (geo.mercator_y(p[1]) / size_m).alias("y"))
    points = lines.where(on_map & (F.size("line") > 0)).select("provider", "trip_id", F.transform("line", at).alias("p"))
    # From the left end to the right one, so that a reversed line gives the same numbers.
    ends = F.transform(F.sequence(F.lit(0), F.greatest(F.size("p") - 2, F.lit(0))),
                       lambda i: F.array_sort(F.array(F.get("p", i), F.get("p", F.least(i + 1, F.size("p") - 1)))))
    segments = points.select("provider", "trip_id", F.explode(F.array_distinct(ends)).alias("s")).select(
        "provider", "trip_id", F.col("s")[0]["x"].alias("x0"), F.col("s")[0]["y"].alias("y0"),
        F.col("s")[1]["x"].alias("x1"), F.col("s")[1]["y"].alias("y1"))
    columns = segments.withColumn("cell_x", F.explode(F.sequence(F.floor("x0"), F.floor("x1"))))

    def height(x):
        """The segment's height at ``x``, never outside its ends."""
        y = F.col("y0") + (x - F.col("x0")) * (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))
        return F.least(F.greatest(y, F.least("y0", "y1")), F.greatest("y0", "y1"))

    enters = F.when(F.col("cell_x") <= F.col("x0"), F.col("y0")).otherwise(height(F.col("cell_x")))
    goes_on = F.col("cell_x") + 1 <= F.col("x1")
    leaves = F.when(goes_on, height(F.col("cell_x") + 1)).otherwise(F.col("y1"))
    cut = columns.select("provider", "trip_id", "cell_x", enters.alias("a"), leaves.alias("b"), goes_on.alias("goes_on"))
    # The right edge belongs to the next column: a line that rises to a corner there doesn't reach the square above.
    last = F.when(F.col("goes_on") & (F.col("b") > F.col("a")), F.ceil("b") - 1).otherwise(F.floor("b"))
    cells = cut.select("provider", "trip_id", "cell_x", F.explode(F.sequence(F.floor("a"), last)).alias("cell_y"))
    return cells.distinct().groupBy("provider", "cell_x", "cell_y").agg(F.count("*").alias("trips"))
