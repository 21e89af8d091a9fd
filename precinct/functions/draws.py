"""Seeded pseudo-random draws that depend only on a row's values.

``DataFrame.sample`` and ``rand(seed)`` depend on the partition layout, so a
recomputed partition (after an executor loss) or a different file split can
choose different rows. A hash of the seed and the row's own values gives the
same draw wherever and whenever the row is processed, and identical rows
share their draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2 ** 32)


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """A DOUBLE in [0, 1) fixed by ``seed`` and the values of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2 ** 32)).cast("double") / F.lit(_TWO_POW_32)


def seeded_order(seed: int, *cols: Column | str) -> Column:
    """A BIGINT sort key fixed by ``seed`` and the values of ``cols``."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
