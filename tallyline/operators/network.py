"""Bus travel over a grid of places: passages through cells, travel times between neighbours, and fastest chains of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import epoch_ms_to_timestamp

#: Cells of one degree; a cell is about 550 m high.
CELLS_PER_DEGREE = 200
#: A vehicle that was away for longer passes a cell anew, and steps between cells take no longer.
AWAY_MS = 1_800_000
#: Places whose paths are searched together.
BLOCK_PLACES = 64
PLACE = ["cell_lat", "cell_lon"]


def passages(reports: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """(id, routeId, directionId, cell_lat, cell_lon, passed_at): each time that a vehicle enters a cell on a route.

    `passed_at` is its first report there. Rows without id, route, direction, position or a
    positive event_time don't count; copies of a report change nothing.
    """
    cell = lambda c: F.floor(F.col(c).cast("decimal(20,10)") * cells_per_degree).cast("int")
    seen = reports.where("event_time > 0 AND id IS NOT NULL AND routeId IS NOT NULL AND directionId IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").select(
        "id", "routeId", "directionId", cell("lat").alias("cell_lat"), cell("lon").alias("cell_lon"), "event_time")
    visits = Window.partitionBy("id", "routeId", "directionId", *PLACE).orderBy("event_time")
    away = F.col("event_time") - F.lag("event_time").over(visits)
    return seen.withColumn("away", away).where(F.col("away").isNull() | (F.col("away") > AWAY_MS)).select(
        "id", "routeId", "directionId", *PLACE, epoch_ms_to_timestamp("event_time").alias("passed_at"))


def _end(column: str, side: str) -> Column:
    return F.col(column).alias(f"{side}_{column}")


def neighbour_times(passed: DataFrame) -> DataFrame:
    """(from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon, seconds): mean time between cells that touch, by direction of travel."""
    order = Window.partitionBy("id", "routeId", "directionId").orderBy("passed_at", *PLACE)
    onward = F.lead(F.struct("passed_at", *PLACE)).over(order)
    steps = passed.withColumn("next", onward).select(
        *[_end(c, "from") for c in PLACE], *[F.col(f"next.{c}").alias(f"to_{c}") for c in PLACE],
        ((F.unix_micros("next.passed_at") - F.unix_micros("passed_at")) / 1e6).alias("seconds"))
    apart = [F.abs(F.col(f"to_{c}") - F.col(f"from_{c}")) for c in PLACE]
    touching = (F.greatest(*apart) <= 1) & (F.least(*apart) + F.greatest(*apart) > 0) & (F.col("seconds") <= AWAY_MS / 1000)
    ends = [f"{side}_{c}" for side in ("from", "to") for c in PLACE]
    return steps.where(touching).groupBy(*ends).agg(F.avg("seconds").alias("seconds"))


def fastest_from(sources: np.ndarray, start: np.ndarray, end: np.ndarray, seconds: np.ndarray, places: int) -> np.ndarray:
    """Least total time from each source to each place over steps (start, end, seconds); infinite if there is no way."""
    order = np.argsort(end, kind="stable")
    start, seconds = start[order], seconds[order]
    targets, first = np.unique(end[order], return_index=True)
    least = np.full((len(sources), places), np.inf)
    least[np.arange(len(sources)), sources] = 0
    while True:
        reached = np.minimum(least[:, targets], np.minimum.reduceat(least[:, start] + seconds, first, axis=1))
        if (reached == least[:, targets]).all():
            return least
        least[:, targets] = reached


def fastest_paths(times: DataFrame) -> DataFrame:
    """The fastest chain of steps between every ordered pair of places that has one.

    Takes and returns from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon, seconds. Each
    group searches from a block of places and gets a copy of the network. All copies together
    are a small share of the result, which has a row for each pair of places.
    """
    starts = times.select(*[f"from_{c}" for c in PLACE]).distinct()
    blocks = max(1, -(-starts.count() // BLOCK_PLACES))
    ends = [f"{side}_{c}" for side in ("from", "to") for c in PLACE]

    def search(block: tuple, steps: pd.DataFrame) -> pd.DataFrame:
        both = np.concatenate([steps[ends[:2]].to_numpy(), steps[ends[2:]].to_numpy()])
        places, number = np.unique(both, axis=0, return_inverse=True)
        start, end = number.reshape(2, -1)
        leaving = np.unique(start)
        sources = leaving[np.arange(len(leaving)) % blocks == block[0]]
        least = fastest_from(sources, start, end, steps["seconds"].to_numpy(), len(places))
        least[np.arange(len(sources)), sources] = np.inf  # a place has no row with itself
        row, to = np.nonzero(np.isfinite(least))
        return pd.DataFrame(np.column_stack([places[sources[row]], places[to]]), columns=ends).assign(seconds=least[row, to])

    copies = times.select(*ends, "seconds", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return copies.groupBy("block").applyInPandas(search, ", ".join(f"{c} int" for c in ends) + ", seconds double")
