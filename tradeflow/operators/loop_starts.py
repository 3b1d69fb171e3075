"""Where price-rising loops start, from labels instead of paths.

Whether a loop can start at a country, how short it can be and at which prices it
closes depends only on the lowest price at which a rising way reaches each other
country. One label per start and country holds that price; each round tries the
cheapest dearer edge of every corridor out of the countries whose label fell, until
none falls. A country's own label is the price at which its loops close. The number of labels does not depend on the number of paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.lookup import cheapest_above
from tradeflow.schemas import PRICE
from tradeflow.session import new_state_dir


def loop_starts(edges: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Per code at which a price-rising loop starts: ``code, fewest_hops, lowest_close, highest_close``.

    The loops are those of :mod:`tradeflow.operators.loops`, over all ``edges``
    (``origin, destination, price``) and of any length. The fewest hops, the lowest
    and the highest closing price may come from different loops. A way that visits
    a country twice can be shortened to a loop with the same opening and closing
    edge, so labels need not remember what they passed.
    """
    spark = edges.sparkSession
    state = state_dir or new_state_dir(spark, "loop_starts")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{state}/{name}")
        return spark.read.schema(df.schema).parquet(f"{state}/{name}")

    usable = edges.where((F.col("price") > 0) & (F.col("origin") != F.col("destination")))
    offers = written(usable.select("origin", "destination", F.col("price").cast(PRICE).alias("price")).distinct(), "edges")
    corridors = written(offers.groupBy("origin", "destination").agg(F.min("price").alias("lowest"), F.max("price").alias("highest")), "corridors")

    fallen = corridors.select(F.col("origin").alias("start"), F.col("destination").alias("at"), F.col("lowest").alias("price"))
    known, first_closings, hops = fallen, [], 1
    while not fallen.isEmpty():
        hops += 1
        label = known.select("start", F.col("at").alias("destination"), F.col("price").alias("label"))
        onward = (
            fallen.where("at != start")
            .join(corridors, (F.col("at") == F.col("origin")) & (F.col("price") < F.col("highest")))
            .join(label, ["start", "destination"], "left")
            # An edge above both prices cannot lower a label that is not above them.
            .where(F.col("label").isNull() | (F.col("label") > F.greatest("price", "lowest")))
        )
        reached = cheapest_above(onward.select("start", "origin", "destination", "price"), offers, ["origin", "destination"])
        reached = reached.groupBy("start", F.col("destination").alias("at")).agg(F.min("offer.price").alias("price"))
        labels = (
            known.withColumn("old", F.col("price"))
            .unionByName(reached.withColumn("old", F.lit(None).cast(PRICE)))
            .groupBy("start", "at")
            .agg(F.min("price").alias("price"), F.min("old").alias("old"))
        )
        labels = written(labels, f"hops={hops}")
        known = labels.drop("old")
        fallen = labels.where("old is null or price < old").drop("old")
        first_closings.append(labels.where("start = at and old is null").select("start", F.lit(hops).alias("fewest_hops")))

    if not first_closings:
        return spark.createDataFrame([], "code string, fewest_hops int, lowest_close decimal(18,2), highest_close decimal(18,2)")
    back = corridors.select(F.col("origin").alias("at"), F.col("destination").alias("start"), "highest")
    dearest = known.join(back, ["start", "at"]).where(F.col("highest") > F.col("price")).groupBy("start").agg(F.max("highest").alias("highest_close"))
    closed = known.where("start = at").select("start", F.col("price").alias("lowest_close"))
    first = reduce(DataFrame.unionByName, first_closings).join(closed, "start")
    return first.join(dearest, "start").select(F.col("start").alias("code"), "fewest_hops", "lowest_close", "highest_close")
