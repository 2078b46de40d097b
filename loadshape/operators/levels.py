"""When a household's use settled at a new level: change points of its daily activity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that a level lasts at least.
SHORTEST = 7
#: What a further level costs, in noise variances times the logarithm of the number of days.
PENALTY = 3.0


def level_starts(y: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the levels after the first one start, in the cheapest split of the series.

    The cost is the squared distance from each level's mean plus a penalty per change. The cheapest
    split of the first ``end`` values extends the cheapest split of a shorter beginning. Of equally good
    splits the one with the fewest levels counts, then the one with the earliest changes.
    """
    n = len(y)
    y = y - y.mean()
    price = penalty * float((np.diff(y) ** 2).mean() / 2) * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y**2))
    slack = 1e-10 * max(squares[-1], 1e-300)
    cost, starts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    cost[0] = -price
    for end in range(shortest, n + 1):
        begin = np.arange(0, end - shortest + 1)
        apart = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + apart + price
        cost[end] = total.min()
        equal = (total <= cost[end] + slack).nonzero()[0].tolist()
        splits = [[*starts[b], b] if b else [] for b in equal]
        starts[end] = min(splits, key=lambda split: (len(split), split))
    return starts[n]


def level_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each series of (date, value) the changes of its level."""
    day = pa.date32()
    kind = pa.list_(pa.struct([("change_date", day), ("before", pa.float64()), ("after", pa.float64())]))
    for batch in batches:
        found = []
        for series in batch:
            y = series.values.field("value").to_numpy()
            cuts = level_starts(y) if len(y) >= 2 * SHORTEST and np.ptp(y) > 0 else []
            means = [float(level.mean()) for level in np.split(y, cuts)]
            dates = [series.values.field("read_date")[cut].as_py() for cut in cuts]
            found.append([{"change_date": d, "before": a, "after": b} for d, a, b in zip(dates, means, means[1:])])
        yield pa.array(found, kind)


def usage_level_changes(activity: DataFrame) -> DataFrame:
    """The dates on which each meter's daily median activity settled at a new level.

    ``activity`` has one row per meter, date and hour. A series has one value per day of a meter's history.
    Meters with fewer than two weeks or constant use have no rows.

    Returns ``meter_id``, ``change_date``, and the mean levels ``before`` and ``after``.
    """
    days = activity.groupBy("meter_id", "read_date").agg(F.median("activity").alias("value"))
    series = days.groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("read_date", "value"))).alias("days"))
    changes = F.arrow_udf(level_changes, "array<struct<change_date: date, before: double, after: double>>")("days")
    return series.select("meter_id", F.inline(changes))
