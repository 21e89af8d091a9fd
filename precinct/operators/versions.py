"""Current versions of offences in an incident store that receives re-sends and revisions.

An offence is identified by ``(incident_id, offence_no)``. The store holds
every version as it landed, with ``reported_at``; rows equal in key and
``reported_at`` are identical copies. The current version is the row with the
latest ``reported_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFENCE_KEY = ("incident_id", "offence_no")


def latest_versions(rows: DataFrame, key=OFFENCE_KEY, order: str = "reported_at") -> DataFrame:
    """One row per key: its latest version, all columns unchanged.

    A top-1 window per key by ``order``. Spark plans it as a per-task top-1
    before the shuffle (so copies and revisions that land in the same task
    collapse there) and one sort of the shuffled rows after it; a maximum
    over whole rows would have to sort every task's input as well, because
    rows with text columns cannot sit in a hash aggregate's buffer. Rows that
    tie on ``order`` are identical copies, so which one is kept does not
    matter. Re-running on the output changes nothing.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
