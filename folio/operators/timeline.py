"""Joins by time between a large table and a calendar of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.session import written


def first_after(facts: DataFrame, calendar: DataFrame, time: str, at: str, value: str, name: str) -> DataFrame:
    """``facts`` with ``name``: the smallest ``value`` of the events whose ``at`` is greater than the row's ``time``.

    It is null for rows without a time or without an event after it.  Every event ends a span of times
    that have the same answer.  Spans are cut at the borders of equal periods, so that the join is by
    equal periods and compares a row only with the spans of its own, whatever the sizes of the tables.
    """
    events = calendar.where(F.col(at).isNotNull() & F.col(value).isNotNull()).groupBy(F.col(at).alias("_until")).agg(F.min(value).alias("_value"))
    first, last, n = events.agg(F.min("_until"), F.max("_until"), F.count("*")).first()
    if not n:
        return facts.withColumn(name, F.lit(None).cast(calendar.schema[value].dataType))
    width = max(1, (last - first) // n)
    # The calendar has one row per event, so ordering it in one task is cheap.
    order = Window.orderBy("_until")
    spans = events.select("_until", F.lag("_until").over(order).alias("_from"),
                          F.min("_value").over(order.rowsBetween(0, Window.unboundedFollowing)).alias(name))
    period = lambda moment: F.greatest(F.floor((moment - first) / width), F.lit(-1)).cast("long")  # -1: before all events
    spans = spans.withColumn("_period", F.explode(F.sequence(F.coalesce(period(F.col("_from")), F.lit(-1).cast("long")), period(F.col("_until")))))
    fits = (F.col("_time") < F.col("_until")) & (F.col("_from").isNull() | (F.col("_time") >= F.col("_from")))
    timed = facts.withColumn("_time", F.col(time)).withColumn("_period", period(F.col(time)))
    right = spans.withColumnRenamed("_period", "_at")
    return (timed.join(right, (F.col("_period") == F.col("_at")) & fits, "left").drop("_time", "_period", "_at", "_from", "_until"))


def totals_before(facts: DataFrame, keys: list[str], time: str, value: str, period: int = 30 * 86_400,
                  keep: list[str] | None = None, many: int = 10_000) -> DataFrame:
    """For every ``keys`` and ``time`` in ``facts``: n, total and last of the rows with the same keys and a smaller time.

    ``last`` is the latest such time; without earlier rows, n is 0 and the rest null.  Rows with a null key
    are left out.  With ``keep``, every other row of ``facts`` comes back with these columns beside its totals.

    Rows of one moment are added up first.  Running totals are then made within periods of ``period`` and over
    whole periods, so a key with many rows, or no key at all, is spread over as many tasks as it has periods.
    With ``keep``, only keys of more than ``many`` rows take that way; the rows of any other key meet in one
    task, which gives each its totals without a join.
    """
    if keep is not None:
        return _rows_with_totals(facts, keys, time, value, period, keep, many)
    moments = facts.groupBy(*keys, time).agg(F.count("*").alias("_n"), F.sum(value).alias("_total")).withColumn("_period", F.floor(F.col(time) / period))
    parts = moments.groupBy(*keys, "_period").agg(F.sum("_n").alias("_n"), F.sum("_total").alias("_total"), F.max(time).alias("_last"))

    def running(table: DataFrame, by: list[str], order: str, last: str, suffix: str) -> DataFrame:
        earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        sums = [F.sum("_n").over(earlier).alias(f"n{suffix}"), F.sum("_total").over(earlier).alias(f"total{suffix}"), F.max(last).over(earlier).alias(f"last{suffix}")]
        return table.select(*keys, "_period", *([time] if time in table.columns else []), *sums)

    inside = running(moments, [*keys, "_period"], time, time, "_inside")
    whole = running(parts, keys, "_period", "_last", "_whole")
    zero = F.lit(0)
    n = F.coalesce("n_inside", zero) + F.coalesce("n_whole", zero)
    total = F.coalesce("total_inside", zero) + F.coalesce("total_whole", zero)
    return inside.join(whole, [*keys, "_period"]).select(
        *keys, time, n.alias("n"), F.when(n > 0, total).alias("total"), F.coalesce("last_inside", "last_whole").alias("last"))


def _rows_with_totals(facts: DataFrame, keys: list[str], time: str, value: str, period: int, keep: list[str], many: int) -> DataFrame:
    def joined(rows: DataFrame) -> DataFrame:
        return rows.join(totals_before(rows, keys, time, value, period), [*keys, time]).select(*keys, time, *keep, "n", "total", "last")

    if not keys:
        return joined(facts)
    large = written(facts.groupBy(*keys).count().where(F.col("count") > many).select(*keys), "large-keys")
    earlier = Window.partitionBy(*keys).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    small = facts.dropna(subset=keys).join(large, keys, "left_anti").select(
        *keys, time, *keep, F.count("*").over(earlier).alias("n"), F.sum(value).over(earlier).alias("total"), F.max(time).over(earlier).alias("last"))
    return small.union(joined(facts.join(large, keys, "left_semi")))
