"""How stored comments changed between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOAD_COLUMNS = ("versionName", "updatedAt")


def comment_history(log: DataFrame, key: str = "commentId") -> DataFrame:
    """Every state of each comment with the time it held.

    ``log`` holds a row per load of a comment. A state begins where any column but the load's own
    differs from the load before, so a return to earlier values is a new state, and rows that repeat a
    load add nothing. ``valid_to`` is the start of the next state, NULL for the latest one.
    """
    by_load = Window.partitionBy(key).orderBy("updatedAt")
    held = F.struct(*[c for c in log.columns if c not in (key, *LOAD_COLUMNS)])
    before = log.withColumn("_before", F.lag(held).over(by_load))
    changed = F.col("_before").isNull() | ~held.eqNullSafe(F.col("_before"))
    text_changed = F.col("_before").isNotNull() & ~F.col("commentText").eqNullSafe(F.col("_before.commentText"))
    states = before.where(changed).withColumns({
        "valid_from": F.col("updatedAt"), "valid_to": F.lead("updatedAt").over(by_load), "text_changed": text_changed,
    })
    columns = [c for c in log.columns if c not in (key, "updatedAt")]
    return states.select(key, "valid_from", "valid_to", *columns, "text_changed")
