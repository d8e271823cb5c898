"""Views per day and referrer, recovered from what each snapshot sums over the 14 days before it.

Overlapping sums of one referrer are taken apart by Richardson-Lucy steps:
days start out level and are scaled, again and again, by how far the listed
sums exceed those of the current days.  Days stay at zero or above, snapshots
that do not list the referrer are left out as unknown, and sums that
contradict each other are met as well as possible.  With a listing every day,
bursts come out on their day; where days are not listed, views may move to one
nearby.

Many referrers are solved together, end to end on one axis.  Neighbouring days
that the same snapshots cover in full always have equal views, so they count as
one stretch: a step takes time for the listings, however far apart they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapseries.functions.timecols import MICROS_PER_DAY

WINDOW_DAYS = 14
#: Most steps for one referrer, and the change of all days together at which they end.
STEPS, SETTLED = 2000, 1e-5
#: About how many listings are solved together.
TOGETHER = 4000


@dataclass
class Sums:
    """Listed sums over stretches of days.

    Listing ``i`` belongs to referrer ``owner[i]``.  It holds ``part[i]`` of
    the stretch ``last[i]``, the rest of ``first[i]`` and all between; both
    are single days.  Stretches have a ``length`` in days and an owner, ``whose``.
    """

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    part: np.ndarray
    listed: np.ndarray
    length: np.ndarray
    whose: np.ndarray

    def add_up(self, views: np.ndarray) -> np.ndarray:
        """The sum that each listing would show for these views a day."""
        total = np.concatenate([[0], np.cumsum(views * self.length)])
        between = total[self.last] - total[self.first + 1]
        return between + self.part * views[self.last] + (1 - self.part) * views[self.first]

    def spread(self, ratio: np.ndarray) -> np.ndarray:
        """Per stretch, the sum of the listings' ratios by how much of a day they hold."""
        add = lambda at, values: np.bincount(at, values, len(self.length))
        whole = np.cumsum(add(self.first + 1, ratio) - add(self.last, ratio))
        return whole + add(self.last, self.part * ratio) + add(self.first, (1 - self.part) * ratio)

    def only(self, wanted: np.ndarray) -> Sums:
        """The same for the ``wanted`` owners alone, a mask."""
        rows, kept = wanted[self.owner], wanted[self.whose]
        moved = np.cumsum(kept) - 1
        return Sums(
            self.owner[rows], moved[self.first[rows]], moved[self.last[rows]], self.part[rows], self.listed[rows],
            self.length[kept], self.whose[kept],
        )


def views_by_day(owner: np.ndarray, days: np.ndarray, part: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, day number and views of each day, and per owner the share of its listed views that these days miss.

    Listing ``i`` of referrer ``owner[i]`` (numbered from 0) was taken when
    ``part[i]`` of day ``days[i]`` had passed, so it holds that day so far
    and the rest of the day 14 days before.
    """
    n, low = owner.max() + 1, days.min() - WINDOW_DAYS
    span = days.max() - low + 2
    at = owner * span + days - low
    starts = np.unique(np.concatenate([at - WINDOW_DAYS, at - WINDOW_DAYS + 1, at, at + 1]))
    place = lambda day: np.searchsorted(starts, day)
    everyone = Sums(owner, place(at - WINDOW_DAYS), place(at), part, sums, np.diff(starts, append=starts[-1] + 1), starts // span)

    seen = everyone.spread(np.ones(len(at)))
    known = seen > 1e-6
    seen = np.where(known, seen, 1)
    total = np.bincount(owner, sums, n)
    result = np.where(known, (total / np.maximum(np.bincount(owner, minlength=n), 1) / WINDOW_DAYS)[everyone.whose], 0)

    left, changing, views = everyone, np.ones(n, bool), result
    for _ in range(STEPS):
        better = views * left.spread(left.listed / np.maximum(left.add_up(views), 1e-9)) / seen[changing[everyone.whose]]
        change = np.bincount(left.whose, np.abs(better - views) * left.length, n)
        ended = changing & (change <= SETTLED * np.bincount(left.whose, better * left.length, n))
        views = better
        if ended.any():
            result[changing[everyone.whose]] = views
            changing &= ~ended
            left, views = everyone.only(changing), result[changing[everyone.whose]]
            if not changing.any():
                break
    result[changing[everyone.whose]] = views

    missed = np.bincount(owner, np.abs(everyone.add_up(result) - sums), n) / np.maximum(total, 1)
    length = everyone.length[known]
    in_stretch = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    whose = np.repeat(everyone.whose[known], length)
    return whose, np.repeat(starts[known], length) + in_stretch - whose * span + low, np.repeat(result[known], length), missed


def recover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Days of referrers given as rows of (repo, referrer, taken, views), the last two as lists."""
    for batch in batches:
        ends = np.cumsum(batch.column("taken").value_lengths().to_numpy())
        groups = np.flatnonzero(np.diff(ends // TOGETHER, prepend=-1))
        for start, stop in zip(groups, [*groups[1:], len(ends)]):
            rows = batch.slice(start, stop - start)
            taken, sums = (rows.column(c).flatten().to_numpy() for c in ("taken", "views"))
            owner = np.repeat(np.arange(len(rows)), rows.column("taken").value_lengths().to_numpy())
            days, rest = np.divmod(taken, MICROS_PER_DAY)
            whose, day, views, missed = views_by_day(owner, days, rest / MICROS_PER_DAY, sums.astype(float))
            yield pa.RecordBatch.from_arrays(
                [rows.column("repo").take(pa.array(whose)), rows.column("referrer").take(pa.array(whose)),
                 pa.array(day.astype("int32")).cast(pa.date32()), pa.array(views), pa.array(missed[whose])],
                ["repo", "referrer", "day", "views", "missed"],
            )


def referrer_daily_views(snapshots: DataFrame) -> DataFrame:
    """Estimated views per (repo, referrer, day), with the share of its listed views that a referrer's days miss.

    ``snapshots`` has the top-list rows; only referrers are read.  A day that
    no listing of the referrer reaches has no row.  A referrer's snapshots of
    one repository are solved in one task, as many as were taken.  The steps
    take far longer than reading, so small tasks are not merged.
    """
    tasks = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = (
        snapshots.filter("entity_type = 'referrer' and views_total is not null and snapshot_time is not null")
        .select("repo", F.col("entity").alias("referrer"), F.unix_micros("snapshot_time").alias("taken"), "views_total")
        .repartition(tasks, "repo", "referrer")
        .groupBy("repo", "referrer", "taken")
        .agg(F.max("views_total").alias("views"))
        .groupBy("repo", "referrer")
        .agg(F.array_sort(F.collect_list(F.struct("taken", "views"))).alias("listed"))
        .select("repo", "referrer", "listed.taken", "listed.views")
    )
    return listed.mapInArrow(recover, "repo string, referrer string, day date, views double, missed double")
