"""Linking a vehicle's ids across an id re-issue.

When a provider re-issues ids, a vehicle's old id stops reporting and a new id starts
reporting where the old one was last seen. A new id may continue an old one of the same
provider when its first poll follows the old id's last poll within ``max_gap_s`` seconds
and lies within ``max_dist_m`` metres of it.

Vehicles parked at one spot vanish and return in the same polls, so ids with the same place and time
are matched as one group with its number of vehicles, never pair by pair. Groups meet through
an equi-join on a time bucket and a grid cell. The closest groups (smallest gap, then smallest
distance) are matched first, as many vehicles as both have, and what is left of them
goes on to the next best. Within matched groups, ids are linked by rank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.session import work_dir

# Longest silence, in seconds, between an old id's last poll and a new id's first poll: three missed
# polls of five minutes each, and some delay.
DEFAULT_MAX_GAP_S = 1300
# Largest distance, in metres, between those two sightings.
DEFAULT_MAX_DIST_M = 50.0
# Metres per degree of latitude, to size grid cells (cells are at least max_dist wide).
_M_PER_DEG = 111_000.0
_ORDER = ("gap_s", "distance_m")


def id_spans(deduped: DataFrame) -> DataFrame:
    """Per (provider, bike_id): first and last poll with their positions (polls with a position)."""
    placed = deduped.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return placed.groupBy("provider", "bike_id").agg(
        F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"),
        F.min_by(F.struct("lat", "lon"), "epoch_s").alias("first_pos"),
        F.max_by(F.struct("lat", "lon"), "epoch_s").alias("last_pos"),
    )


def _sightings(spans: DataFrame, side: str, at: str, place: str) -> DataFrame:
    """Ids with the poll and place that they are matched by, their group and their rank in it."""
    df = spans.select("provider", F.col("bike_id").alias(f"{side}_bike_id"), F.col(at).alias(f"{side}_s"),
                      F.col(f"{place}.lat").alias(f"{side}_lat"), F.col(f"{place}.lon").alias(f"{side}_lon"))
    key = [f"{side}_s", f"{side}_lat", f"{side}_lon"]
    return df.withColumn(side, F.struct("provider", *key)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("provider", *key).orderBy(f"{side}_bike_id")))


def candidate_groups(old: DataFrame, new: DataFrame, max_gap_s: int, max_dist_m: float) -> DataFrame:
    """Groups of old and new ids that may be the same vehicles, with the size of each."""
    # Cells of at least max_dist_m on each side (longitude degrees shrink towards the poles).
    cell = max_dist_m / _M_PER_DEG * 4

    def groups(df: DataFrame, side: str, n: str) -> DataFrame:
        place = [F.floor(F.col(f"{side}.{side}_{x}") / cell).alias(c) for x, c in (("lat", "cy"), ("lon", "cx"))]
        return df.groupBy(side).agg(F.count("*").alias(n)).select(
            side, n, F.col(f"{side}.provider").alias("provider"), F.floor(F.col(f"{side}.{side}_s") / max_gap_s).alias("tb"), *place)

    near = groups(new, "new", "n_new")
    for column, steps in (("tb", (-1, 0)), ("cy", (-1, 0, 1)), ("cx", (-1, 0, 1))):
        near = near.withColumn(column, F.explode(F.transform(F.array(*map(F.lit, steps)), lambda step: F.col(column) + step)))
    gap = F.col("new.new_s") - F.col("old.old_s")
    return (
        near.join(groups(old, "old", "n_old"), ["provider", "tb", "cy", "cx"])
        .withColumn("gap_s", gap).filter((gap > 0) & (gap <= max_gap_s))
        .withColumn("distance_m", geo.geodesic_m("old.old_lat", "old.old_lon", "new.new_lat", "new.new_lon"))
        .filter(F.col("distance_m") <= max_dist_m)
        .select("old", "new", "n_old", "n_new", *_ORDER)
    )


def match_groups(candidates: DataFrame) -> DataFrame:
    """``old, new, gap_s, distance_m, n, from_old, from_new``: how many vehicles of two groups are the same, and from which rank on.

    In each round, a group of new ids is matched with its best group of old ids if that one has vehicles left
    after all groups that are closer to it. The best pair of all always is, so every round ends some group.
    """
    work_dir(candidates.sparkSession)
    before = Window.partitionBy("old").orderBy(*_ORDER, "new").rowsBetween(Window.unboundedPreceding, -1)
    best = Window.partitionBy("new").orderBy(*_ORDER, "old")
    open_pairs, matched = candidates.checkpoint(eager=True), []
    while not matched or not open_pairs.isEmpty():
        taken = (
            open_pairs.withColumn("closer", F.coalesce(F.sum("n_new").over(before), F.lit(0)))
            .withColumn("place", F.row_number().over(best)).where("place = 1 and closer < n_old")
            .select("old", "new", *_ORDER, F.least("n_new", F.col("n_old") - F.col("closer")).alias("n"), F.lit(len(matched)).alias("round"))
            .checkpoint(eager=True)
        )
        matched.append(taken)
        for side in ("old", "new"):
            used = taken.groupBy(side).agg(F.sum("n").alias("used"))
            open_pairs = open_pairs.join(used, side, "left").withColumn(
                f"n_{side}", F.col(f"n_{side}") - F.coalesce("used", F.lit(0))).drop("used").where(f"n_{side} > 0")
        open_pairs = open_pairs.checkpoint(eager=True)
    found = reduce(DataFrame.unionByName, matched)
    for side, other in (("old", "new"), ("new", "old")):
        earlier = Window.partitionBy(side).orderBy("round", *_ORDER, other).rowsBetween(Window.unboundedPreceding, -1)
        found = found.withColumn(f"from_{side}", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return found.drop("round")


def link_rotated_ids(deduped: DataFrame, max_gap_s: int = DEFAULT_MAX_GAP_S,
                     max_dist_m: float = DEFAULT_MAX_DIST_M) -> DataFrame:
    """``provider, old_bike_id, new_bike_id, old_last_s, new_first_s, gap_s, distance_m``: one-to-one links."""
    spans = id_spans(deduped)
    old, new = _sightings(spans, "old", "last_s", "last_pos"), _sightings(spans, "new", "first_s", "first_pos")
    matched = match_groups(candidate_groups(old, new, max_gap_s, max_dist_m))
    links = matched.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    for side, ids in (("old", old), ("new", new)):
        ranked = ids.select(side, F.col("rank").alias("i_rank"), f"{side}_bike_id")
        links = links.withColumn("i_rank", F.col(f"from_{side}") + F.col("i")).join(ranked, [side, "i_rank"]).drop("i_rank")
    return links.select("old.provider", "old_bike_id", "new_bike_id", F.col("old.old_s").alias("old_last_s"),
                        F.col("new.new_s").alias("new_first_s"), *_ORDER)
