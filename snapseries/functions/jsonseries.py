"""Export a keyed series as one time-ordered JSON array per key.

The list per key is bounded by the series it exports (thinned growth
curves, leader grids); large raw series must be thinned first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapseries.functions.timecols import iso_utc


def series_json(
    df: DataFrame,
    keys: Sequence[str],
    fields: dict[str, Column],
    order: Sequence[Column],
    out_col: str = "json",
) -> DataFrame:
    """One JSON array per key of objects with ``fields`` in ``order``.

    ``fields`` maps output keys to columns, in output order; a ``time`` field
    given as a timestamp is written as ISO 8601 UTC text.  Null values are
    written as JSON null, never left out.
    """
    rendered = {
        name: (iso_utc(c) if name == "time" else c) for name, c in fields.items()
    }
    item = F.struct(
        F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)]).alias("_order"),
        F.struct(*[c.alias(name) for name, c in rendered.items()]).alias("_value"),
    )
    sorted_values = F.transform(F.array_sort(F.collect_list(item)), lambda x: x["_value"])
    return df.groupBy(*keys).agg(
        F.to_json(sorted_values, {"ignoreNullFields": "false"}).alias(out_col)
    )
