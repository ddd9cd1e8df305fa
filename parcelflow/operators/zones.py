"""Division of a plane into rectangles that differ most in a value: a small regression tree with exact cuts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.sources.storage import cut_lineage

EXACT = "decimal(28,18)"  # sums of these do not depend on the order of rows, so equal cuts tie exactly
NO_GAIN = 1e-15


@dataclass(frozen=True)
class Zone:
    """Points with ``above < value <= upto`` on both axes; ``None`` is open."""

    above: tuple[float | None, float | None] = (None, None)
    upto: tuple[float | None, float | None] = (None, None)

    def holds(self, axes: tuple[str, str]) -> Column:
        inside = F.lit(True)
        for axis, low, high in zip(axes, self.above, self.upto):
            inside = inside if low is None else inside & (F.col(axis) > low)
            inside = inside if high is None else inside & (F.col(axis) <= high)
        return inside

    def cut(self, axis: int, at: float) -> tuple[Zone, Zone]:
        put = lambda bounds: tuple(at if i == axis else bound for i, bound in enumerate(bounds))
        return replace(self, upto=put(self.upto)), replace(self, above=put(self.above))


def zone_of(zones: list[Zone], axes: tuple[str, str]) -> Column:
    """Number of the zone that holds a row; null for none."""
    return F.coalesce(*[F.when(zone.holds(axes), F.lit(i)) for i, zone in enumerate(zones)])


def best_cuts(points: DataFrame, zones: list[Zone], axes: tuple[str, str], value: str, least: float) -> dict[int, tuple]:
    """``{zone: (gain, axis, c)}``: the cut of each zone that most lowers the squared deviation of ``value``.

    ``least`` is the number of points that each side must keep.  Points are first summed by coordinate.  Running sums
    come from sorted ranges, each of which adds the totals of the ranges before it, so no zone is one task.
    """
    named = points.select(zone_of(zones, axes).alias("zone"), F.col(value).cast(EXACT).alias("y"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("axis"), F.col(a).alias("c")) for i, a in enumerate(axes)])).alias("at"))
    sums = named.where("zone is not null").groupBy("zone", "at.axis", "at.c").agg(F.count("*").alias("n"), F.sum("y").alias("s"))
    key = ["zone", "axis"]
    ranged = cut_lineage(sums.repartitionByRange(*key, "c").withColumn("range", F.spark_partition_id()))
    whole, earlier = Window.partitionBy(*key), Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*key, "range").agg(F.sum("n").alias("range_n"), F.sum("s").alias("range_s")).select(
        *key, "range", *[F.sum(f"range_{c}").over(whole).alias(f"all_{c}") for c in "ns"],
        *[F.coalesce(F.sum(f"range_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ns"])
    so_far = Window.partitionBy("range", *key).orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = ranged.select(*key, "range", "c", *[F.sum(c).over(so_far).alias(c) for c in "ns"]).join(
        totals, [*key, "range"]).select(*key, "c", (F.col("n") + F.col("before_n")).alias("n1"),
                                        (F.col("s") + F.col("before_s")).alias("s1"), "all_n", "all_s")
    n1, n2 = F.col("n1"), F.col("all_n") - F.col("n1")
    apart = F.col("s1").cast("double") / n1 - (F.col("all_s") - F.col("s1")).cast("double") / n2
    cuts = sides.where((n1 >= least) & (n2 >= least) & (n2 > 0)).withColumn("gain", apart * apart * (n1.cast("double") * n2 / F.col("all_n")))
    best = cuts.where(F.col("gain") > NO_GAIN).groupBy("zone").agg(
        F.min(F.struct((-F.col("gain")).alias("loss"), "axis", "c")).alias("best")).collect()
    return {r["zone"]: tuple(r["best"]) for r in best}


def divide(points: DataFrame, axes: tuple[str, str], value: str, cuts: int, least_share: float) -> list[Zone]:
    """Zones after up to ``cuts`` cuts, each the best of all zones; ties go to the first axis, then the smallest place.

    Each side of a cut keeps at least ``least_share`` of all points.  Only the two zones of the last cut are searched again.
    """
    least = points.count() * least_share
    best, fresh = {}, [Zone()]
    for _ in range(cuts):
        found = best_cuts(points, fresh, axes, value, least)
        best |= {zone: found.get(i) for i, zone in enumerate(fresh)}
        open_zones = [zone for zone, cut in best.items() if cut]
        if not open_zones:
            return list(best)
        chosen = min(open_zones, key=best.get)
        _, axis, at = best.pop(chosen)
        fresh = list(chosen.cut(axis, at))
    return [*best, *fresh]
