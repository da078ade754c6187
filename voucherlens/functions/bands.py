"""Segment band schemes and the CASE expressions that apply them.

A scheme maps each segment name to an ordered list of labelled, inclusive
integer ranges; the first band by position that holds a value gives its label.
Schemes are small configuration (the band table has a fixed handful of rows),
so they are read once on the driver and compiled into a ``CASE WHEN`` column
that runs inside generated code on every executor.  History and requests are
labelled from the same scheme object, so the two sides cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.schemas import FREQUENCY, RECENCY


@dataclass(frozen=True)
class Band:
    """One labelled range; ``upper`` of ``None`` means no upper limit."""

    variant: str
    lower: int
    upper: int | None
    position: int = 0

    def holds(self, value: Column) -> Column:
        cond = value >= F.lit(self.lower)
        if self.upper is not None:
            cond = cond & (value <= F.lit(self.upper))
        return cond


@dataclass(frozen=True)
class BandScheme:
    """Bands per segment name, each list ordered by position."""

    name: str
    segments: dict[str, tuple[Band, ...]] = field(default_factory=dict)

    def bands(self, segment_name: str) -> tuple[Band, ...]:
        if segment_name not in self.segments:
            raise KeyError(f"scheme {self.name!r} has no bands for {segment_name!r}")
        return self.segments[segment_name]

    def label(self, segment_name: str, value: Column) -> Column:
        """Label of the first band holding ``value``; null if none or null."""
        expr = None
        for band in self.bands(segment_name):
            expr = (F if expr is None else expr).when(band.holds(value), F.lit(band.variant))
        return expr if expr is not None else F.lit(None).cast("string")


def _scheme(name: str, rows: dict[str, list[tuple[str, int, int | None]]]) -> BandScheme:
    return BandScheme(
        name,
        {
            seg: tuple(Band(v, lo, hi, i + 1) for i, (v, lo, hi) in enumerate(bands))
            for seg, bands in rows.items()
        },
    )


# The history's bands: order counts 0-4, 5-13, 14-37; calendar days since the
# last order 30-60, 61-90, 91-120, 121-180, and '180+' from day 181 on.
BATCH_BANDS = _scheme(
    "batch",
    {
        FREQUENCY: [("0-4", 0, 4), ("5-13", 5, 13), ("14-37", 14, 37)],
        RECENCY: [
            ("30-60", 30, 60),
            ("61-90", 61, 90),
            ("91-120", 91, 120),
            ("121-180", 121, 180),
            ("180+", 181, None),
        ],
    },
)

# The request side's own bands: the same order counts, and elapsed days
# 0-30, 31-60, 61-90, 91-120, 121-180, '181+' from day 181 on.
SERVING_BANDS = _scheme(
    "serving",
    {
        FREQUENCY: [("0-4", 0, 4), ("5-13", 5, 13), ("14-37", 14, 37)],
        RECENCY: [
            ("0-30", 0, 30),
            ("31-60", 31, 60),
            ("61-90", 61, 90),
            ("91-120", 91, 120),
            ("121-180", 121, 180),
            ("181+", 181, None),
        ],
    },
)


def scheme_from_table(bands: DataFrame, scheme: str) -> BandScheme:
    """Build a scheme from band rows (scheme, segment_name, variant, position,
    lower_bound, upper_bound).

    The table is configuration, so its rows for one scheme are brought to the driver.
    """
    rows = (
        bands.filter(F.col("scheme") == scheme)
        .select("segment_name", "variant", "position", "lower_bound", "upper_bound")
        .dropDuplicates()
        .collect()
    )
    if not rows:
        raise ValueError(f"band table has no rows for scheme {scheme!r}")
    segments: dict[str, list[Band]] = {}
    for r in rows:
        segments.setdefault(r["segment_name"], []).append(
            Band(r["variant"], int(r["lower_bound"]),
                 None if r["upper_bound"] is None else int(r["upper_bound"]),
                 int(r["position"]))
        )
    return BandScheme(
        scheme,
        {seg: tuple(sorted(bs, key=lambda b: (b.position, b.variant))) for seg, bs in segments.items()},
    )
