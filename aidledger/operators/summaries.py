"""Sums over priced lines: grouped sums, day totals, status buckets and nesting.

Every sum here is a hash aggregate with a partial (map-side) step, so a hot key
such as the heavy case reaches the shuffle as one partial row per task, not as
its raw lines.  Sums of nothing are 0 where a report promises a number and
null where it promises SQL's sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.operators.lines import PAID, PLANNED

Keys = str | Sequence[str]


def _keys(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def zero_if_null(c: Column) -> Column:
    """``coalesce(c, 0)`` as a bigint: the sum of nothing is 0."""
    return F.coalesce(c, F.lit(0).cast("bigint"))


def sum_by(lines: DataFrame, keys: Keys, value: str = "line_amount", name: str = "amount") -> DataFrame:
    """Grouped SQL sum: null keys form their own group, the sum is null if all values are."""
    return lines.groupBy(*_keys(keys)).agg(F.sum(value).alias(name))


def sum_by_case(lines: DataFrame) -> DataFrame:
    """Amount per case.  The case determines its description, so it joins the key."""
    return sum_by(lines, ["case_id", "support_name"])


def sum_by_date_and_type(lines: DataFrame) -> DataFrame:
    """Amount per pay date and kind-of-amount name; codes sharing a name merge."""
    return sum_by(lines, ["pay_date", "rate_type_name"])


def sum_by_period(lines: DataFrame) -> DataFrame:
    """Amount per period bounds and support description, across cases."""
    return sum_by(lines, ["period_start", "period_end", "support_name"])


def grand_total(df: DataFrame, value: str = "amount", name: str = "grand_total") -> DataFrame:
    """One row holding the sum of all non-null values, 0 when there are none."""
    return df.agg(zero_if_null(F.sum(value)).alias(name))


def with_grand_total(df: DataFrame, value: str = "amount", name: str = "grand_total") -> DataFrame:
    """Each row beside the grand total of ``value``.

    The total is a scalar subquery: it is computed once and read as a constant,
    with no cross join and no single-partition window over the rows.
    """
    total = grand_total(df, value, name)
    return df.withColumn(name, total.scalar())


def status_day_sums(lines: DataFrame) -> DataFrame:
    """Sum per case, pay date and status; null dates and statuses are their own values."""
    return sum_by(lines, ["case_id", "pay_date", "status"])


def case_day_total(day_sums: DataFrame, value: str = "amount", name: str = "day_total") -> DataFrame:
    """Each (case, date, status) sum beside the whole day's sum for the case.

    This is the sum over the partition of case and date, not a running sum.  It
    is applied to the per-status sums, so each window partition holds at most
    one row per status however many lines the day had.
    """
    day = Window.partitionBy("case_id", "pay_date")
    return day_sums.withColumn(name, F.sum(value).over(day))


def distinct_payment_rows(lines: DataFrame) -> DataFrame:
    """Distinct (case, date, status, day total) rows.

    A day with two statuses gives two rows, each with the whole day's sum, so
    totals over these rows count such a day once per status.
    """
    return day_total_rows(status_day_sums(lines))


def day_total_rows(day_sums: DataFrame) -> DataFrame:
    """Per-(case, date, status) sums turned into rows carrying the whole day's sum."""
    with_day = case_day_total(day_sums)
    return with_day.select("case_id", "pay_date", "status", F.col("day_total").alias("amount"))


def split_payment_rows(lines: DataFrame) -> DataFrame:
    """Per (case, date, status) rows holding only that status's lines."""
    return status_day_sums(lines)


def bucket_sum(value: str, status: str) -> Column:
    """Sum of ``value`` over rows whose status equals ``status`` exactly, 0 if none."""
    return zero_if_null(F.sum(F.when(F.col("status") == F.lit(status), F.col(value))))


def sum_by_status(
    df: DataFrame,
    key: Keys,
    buckets: dict[str, str] | None = None,
    value: str = "amount",
) -> DataFrame:
    """Total over every status plus one summed column per named status bucket."""
    buckets = {"paid": PAID, "planned": PLANNED} if buckets is None else buckets
    aggs = [zero_if_null(F.sum(value)).alias("total")]
    aggs += [bucket_sum(value, status).alias(name) for name, status in buckets.items()]
    return df.groupBy(*_keys(key)).agg(*aggs)


def regroup_total(df: DataFrame, key: Keys, value: str = "amount", name: str = "total") -> DataFrame:
    """Second-level total of summed rows per key, 0 when all are null."""
    return df.groupBy(*_keys(key)).agg(zero_if_null(F.sum(value)).alias(name))


def order_details(items: Column) -> Column:
    """Sort a list of structs by its fields in order, ascending with nulls first."""
    return F.sort_array(items, asc=True)


def nest_details(fields: Sequence[str], name: str) -> Column:
    """Aggregate expression collecting a group's rows into an ordered child list.

    Used only for groups bounded by the calendar or by the kinds of amount: a
    case's payment days, or a date's kinds of amount.
    """
    return order_details(F.collect_list(F.struct(*fields))).alias(name)


def beside_group_total(
    df: DataFrame, keys: Keys, value: str, name: str, null_safe: Sequence[str] = ()
) -> DataFrame:
    """Each row beside the sum of ``value`` over its group.

    The totals are a partial-then-final aggregate joined back on the keys, so a
    heavy group is summed map-side and its rows are split across tasks by the
    skew-join handling of adaptive execution, rather than buffered by one
    window task.  Keys named in ``null_safe`` treat nulls as one value.
    """
    keys = _keys(keys)
    totals = df.groupBy(*keys).agg(F.sum(value).alias(name))
    renamed = totals.select(*[F.col(k).alias(f"__g_{k}") for k in keys], name)
    cond = [
        (df[k].eqNullSafe(renamed[f"__g_{k}"]) if k in null_safe else df[k] == renamed[f"__g_{k}"])
        for k in keys
    ]
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"__g_{k}" for k in keys])


def correlate_groups(df: DataFrame, key: Keys, value: str = "amount", name: str = "group_total") -> DataFrame:
    """Details beside their group's total, as one grouped sum joined back."""
    return beside_group_total(df, key, value, name)
