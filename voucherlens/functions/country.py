"""Country matching key.

History groups countries exactly as stored; lookups match them without regard
to letter case.  The key is the full Unicode lower-case form with no trimming,
so 'Brazil ' and 'brazil' stay different keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def country_key(c: Column | str = "country_code") -> Column:
    """Lower-cased country text used to match requests with winners."""
    return F.lower(F.col(c) if isinstance(c, str) else c)
