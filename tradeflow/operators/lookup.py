"""For every row, the cheapest offer above its price: an as-of join over prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cheapest_above(rows: DataFrame, offers: DataFrame, by: list[str], price: str = "price") -> DataFrame:
    """``rows`` with ``offer``, the row of ``offers`` with the lowest price above its own; null if there is none.

    Both have the columns ``by``, which must be equal, and ``price``. Of equally
    cheap offers the one whose columns compare smallest is taken, in their order.
    Offers are not joined with rows: both are sorted together, dearest first, and
    each row sees the last offer before it, so a busy key costs a sort, not a square.
    """
    offer = F.struct(*[F.col(c) for c in [price, *(c for c in offers.columns if c not in [*by, price])]])
    best = offers.groupBy(*by, price).agg(F.min(offer).alias("offer"))
    asked = rows.select(*by, price, F.struct(*rows.columns).alias("row"), F.lit(None).cast(best.schema["offer"].dataType).alias("offer"))
    offered = best.select(*by, price, F.lit(None).cast(asked.schema["row"].dataType).alias("row"), "offer")
    # At one price, rows come before offers: an offer must be dearer.
    dearest_first = Window.partitionBy(*by).orderBy(F.desc(price), F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = asked.unionByName(offered).withColumn("offer", F.last("offer", ignorenulls=True).over(dearest_first))
    return seen.where(F.col("row").isNotNull()).select("row.*", "offer")
