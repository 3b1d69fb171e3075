"""Price-rising round trips between two countries, traced to their trades.

:func:`first_returns` finds for every trade the first later and dearer trade back,
:func:`cheapest_openings` the cheapest earlier trade that it brings home. Trades of a pair are never joined with each other.

For returns, the highest price of each day and month is kept per corridor. A trade first looks through the days left in its
own month, then for the first later month that was dear enough, and then for the
day in it; only that day's prices are searched. The lists it looks through have one
entry per day of a month or per month, however many trades there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.lookup import cheapest_above


def _first(entries: str, after: Column, above: Column) -> Column:
    """The first entry (``at, top``) of a sorted list later than ``after`` that reaches above ``above``."""
    return F.get(F.filter(entries, lambda e: (e["at"] > after) & (e["top"] > above)), F.lit(0))["at"]


def first_returns(trades: DataFrame) -> DataFrame:
    """``trades`` that have a return, each with its first one.

    ``trades`` has ``id, origin, destination, date, price`` without nulls, ``price``
    being a unit price. A return runs the other way on a later day at a higher price,
    and only trades above price 0 have one. The first is that of the earliest day,
    then the lowest price, then the smallest id. Adds ``return_id, return_date,
    return_price``; repeated rows each get their own.
    """
    trades = trades.select("id", "origin", "destination", "date", "price").where("origin != destination")
    month = F.trunc("date", "month")
    back = trades.select(F.col("destination").alias("origin"), F.col("origin").alias("destination"), "id", "date", "price")
    days = back.groupBy("origin", "destination", month.alias("month"), "date").agg(F.max("price").alias("top"))
    entry = F.array_sort(F.collect_list(F.struct(F.col("date").alias("at"), "top")))
    by_month = days.groupBy("origin", "destination", "month").agg(entry.alias("days"), F.max("top").alias("top"))
    months = by_month.groupBy("origin", "destination").agg(F.array_sort(F.collect_list(F.struct(F.col("month").alias("at"), "top"))).alias("months"))

    asked = trades.where("price > 0").withColumn("month", month)
    days = by_month.drop("top")
    # Each list is read and dropped right after its join: the next shuffle moves trades, not lists.
    own = asked.join(days, ["origin", "destination", "month"], "left").withColumn("day", _first("days", F.col("date"), F.col("price"))).drop("days")
    waiting = own.where("day is null").drop("day").join(months, ["origin", "destination"])
    waiting = waiting.withColumn("month", _first("months", F.col("month"), F.col("price"))).drop("months").where("month is not null")
    later = waiting.join(days, ["origin", "destination", "month"]).withColumn("day", _first("days", F.col("date"), F.col("price")))
    columns = ["id", "origin", "destination", "date", "price", "day"]
    dated = own.where("day is not null").select(*columns).unionByName(later.select(*columns))
    offers = back.withColumnRenamed("date", "day")
    return cheapest_above(dated, offers, ["origin", "destination", "day"]).select(
        *columns[:-1], F.col("offer.id").alias("return_id"), F.col("day").alias("return_date"), F.col("offer.price").alias("return_price")
    )


def cheapest_openings(trades: DataFrame) -> DataFrame:
    """``trades`` that close a round trip, each with its cheapest ``opening``.

    ``trades`` has ``id, origin, destination, at, price`` without nulls. An opening runs
    the other way at an earlier time and a lower price above 0; of equally cheap ones
    the earliest counts, then the smallest id. ``opening`` is ``(price, at, id)``.

    The cheapest trade so far is a running minimum. It is taken over days first and
    then within each day, so that the trades of a busy pair spread over tasks.
    """
    opening = F.when(F.col("price") > 0, F.struct("price", "at", "id"))
    forth = F.col("origin") < F.col("destination")
    ways = {"forth": F.min(F.when(forth, opening)), "back": F.min(F.when(~forth, opening))}
    keyed = trades.where("origin != destination").withColumns(
        {"low": F.least("origin", "destination"), "high": F.greatest("origin", "destination"), "day": F.to_date("at")}
    )
    before_today = Window.partitionBy("low", "high").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = keyed.groupBy("low", "high", "day").agg(*(cheapest.alias(way) for way, cheapest in ways.items()))
    days = days.select("low", "high", "day", *(F.min(way).over(before_today).alias(f"{way}_before") for way in ways))
    today = Window.partitionBy("low", "high", "day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    found = keyed.withColumns({way: cheapest.over(today) for way, cheapest in ways.items()}).join(days, ["low", "high", "day"])
    best = F.when(forth, F.least("back", "back_before")).otherwise(F.least("forth", "forth_before"))
    return found.select(*trades.columns, best.alias("opening")).where(F.col("opening.price") < F.col("price"))
