"""Daily, weekly and other cycles in each meter's load, found in spite of missing hours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A cycle explains at least this share of the variance of the load ...
SMALLEST_SHARE = 0.02
#: ... and more than the strongest cycle of pure noise does in all but this share of series.
CHANCE = 0.001
#: A history holds a cycle at least so many times.
REPEATS = 3
#: Frequencies tried for each one that the length of the history tells apart.
FINENESS = 4


def strongest_frequency(rest: np.ndarray) -> tuple[float, float]:
    """The frequency (per hour) with the most power in ``rest``, zero where hours are missing, and that power."""
    size = FINENESS * 2 ** int(np.ceil(np.log2(len(rest))))
    power = np.abs(np.fft.rfft(rest, size)) ** 2
    first = int(np.ceil(REPEATS * size / len(rest)))
    peak = first + int(power[first:].argmax())
    shift = 0.0
    if first < peak < len(power) - 1:
        # The peak lies where a parabola through the three highest values has its top.
        left, top, right = power[peak - 1 : peak + 2]
        bend = left - 2 * top + right
        shift = 0.5 * (left - right) / bend if bend < 0 else 0.0
    return (peak + float(np.clip(shift, -0.5, 0.5))) / size, float(power[peak])


def load_cycles_of(hours: np.ndarray, load: np.ndarray) -> list[tuple[float, float, float]]:
    """Period in hours, amplitude and share of the variance of each cycle, in the order of their strength when found.

    The strongest cycle is fitted to the hours present, together with those found before, and taken out. This repeats until
    what is left looks like noise. Taking cycles out also removes the echoes that gaps give them at other periods.
    """
    at = hours - hours.min()
    n, variance = len(load), float(load.var())
    if at.max() < 2 * REPEATS or variance <= 1e-12 * float((load**2).mean()):
        return []
    least = max(SMALLEST_SHARE, 2 * np.log(n / 2 / CHANCE) / n)
    rest, waves, frequencies, fit = load - load.mean(), [np.ones(n)], [], np.zeros(1)
    while len(waves) + 2 < n:
        series = np.zeros(int(at.max()) + 1)
        series[at] = rest
        frequency, power = strongest_frequency(series)
        if 2 * power / n**2 < least * variance:
            break
        frequencies.append(frequency)
        waves += [np.cos(2 * np.pi * frequency * at), np.sin(2 * np.pi * frequency * at)]
        design = np.stack(waves, axis=1)
        fit = np.linalg.lstsq(design, load, rcond=None)[0]
        rest = load - design @ fit
    amplitudes = np.hypot(fit[1::2], fit[2::2])
    return [(1 / f, float(a), float(a * a / 2 / variance)) for f, a in zip(frequencies, amplitudes)]


def found_cycles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The cycles of each series of (at, reading)."""
    fields = ["period_hours", "amplitude", "share"]
    kind = pa.list_(pa.struct([(name, pa.float64()) for name in fields]))
    for batch in batches:
        series = ((s.values.field("at").to_numpy(), s.values.field("reading").to_numpy()) for s in batch)
        yield pa.array([[dict(zip(fields, cycle)) for cycle in load_cycles_of(*s)] for s in series], kind)


def load_cycles(clean: DataFrame) -> DataFrame:
    """Each meter's cycles: ``meter_id``, ``period_hours``, ``amplitude`` (kWh per hour) and ``share`` of the load's variance.

    ``clean`` has one row per meter, date and hour, so a series is as long as the meter's history. A pattern that is
    no pure wave shows as its period and fractions of it, for example 168, 84 and 56 hours for quiet weekends.
    Constant load, noise and histories of a few hours have no cycles and no rows.
    """
    slot = F.struct((F.unix_date("read_date").cast("long") * 24 + F.col("hour")).alias("at"), "reading")
    series = clean.groupBy("meter_id").agg(F.collect_list(slot).alias("series"))
    cycles = F.arrow_udf(found_cycles, "array<struct<period_hours: double, amplitude: double, share: double>>")("series")
    return series.select("meter_id", F.inline(cycles))
