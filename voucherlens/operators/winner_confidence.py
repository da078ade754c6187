"""How sure a winning amount is.

The history is resampled many times: in each resample every assignment counts
as often as a draw from the Poisson distribution with mean 1 says.  A sum of such
draws is itself Poisson-distributed, with the number of rows for its mean, so a
resample needs one draw per amount and not one per assignment.  The draws start
from a hash of the group, and a rerun gives the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.operators.winners import GROUP
from voucherlens.schemas import AMOUNT

#: Resamples of every group; the share of those won is off by 0.016 at most, as a standard error.
RESAMPLES = 1000


def win_share(uses: np.ndarray, seed: int) -> float:
    """The share of resamples that the most-used amount wins again.

    ``uses`` go by ascending amount, so the first of equals is the smallest, which
    wins a tie.  Resamples without any row don't count.
    """
    draws = np.random.default_rng(seed).poisson(uses[:, None], (len(uses), RESAMPLES))
    draws = draws[:, draws.any(0)]
    return float((draws.argmax(0) == uses.argmax()).mean()) if draws.size else 1.0


def _confidence(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(AMOUNT)
    uses = group["uses"].to_numpy()
    winner = group.iloc[[uses.argmax()]]
    return winner[[*GROUP, AMOUNT]].assign(rows=uses.sum(), confidence=win_share(uses, int(winner["seed"].iloc[0])))


def winner_confidence(usage: DataFrame) -> DataFrame:
    """Every group's winner, its number of rows, and the share of resamples that the winner wins.

    ``usage`` counts uses per group and amount; a group has one row per amount
    there, so Python sees a few rows per group and none of the history.
    """
    seed = F.xxhash64(*GROUP).bitwiseAND(F.lit((1 << 63) - 1))
    kind = f"segment_name string, country_code string, variant string, {AMOUNT} int, rows long, confidence double"
    return usage.where("uses > 0").withColumn("seed", seed).groupBy(*GROUP).applyInPandas(_confidence, kind)
