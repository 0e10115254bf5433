"""Row-shape steps: total rows, statement footers, flattening and numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.operators.summaries import grand_total
from aidledger.sources.tables import write_table


def append_total_row(df: DataFrame, value: str = "amount", kind: str = "row_kind") -> DataFrame:
    """The rows tagged ``case`` followed by one ``total`` row.

    The total row carries the sum of the non-null values (0 when there are
    none) and nulls in every other column; it exists even for empty input.
    """
    rows = df.withColumn(kind, F.lit("case"))
    total = grand_total(df, value, value).withColumn(kind, F.lit("total"))
    return rows.unionByName(total, allowMissingColumns=True)


def append_case_footers(
    report: DataFrame,
    details: str = "payments",
    footers: Sequence[str] = ("total", "paid", "planned"),
    key: str = "case_id",
) -> DataFrame:
    """One row per list item, then one footer row per summed column.

    Items and footers share one struct shape (``row_kind, pay_date, status,
    amount``); each case's rows are numbered from 1 in that order.
    """
    item = F.transform(
        F.col(details),
        lambda p: F.struct(
            F.lit("payment").alias("row_kind"),
            p["pay_date"].alias("pay_date"),
            p["status"].alias("status"),
            p["amount"].alias("amount"),
        ),
    )
    date_type = report.schema[details].dataType.elementType["pay_date"].dataType.simpleString()
    foot = F.array(
        *[
            F.struct(
                F.lit(name).alias("row_kind"),
                F.lit(None).cast(date_type).alias("pay_date"),
                F.lit(None).cast("string").alias("status"),
                F.col(name).cast("bigint").alias("amount"),
            )
            for name in footers
        ]
    )
    rows = report.select(key, F.posexplode(F.concat(item, foot)).alias("pos", "row"))
    return rows.select(
        key,
        (F.col("pos") + 1).alias("position"),
        "row.row_kind",
        "row.pay_date",
        "row.status",
        "row.amount",
    )


def flatten_details(df: DataFrame, name: str, keep: Sequence[str], position: str = "position") -> DataFrame:
    """One row per child of a list column, with its 1-based place in the list."""
    exploded = df.select(*keep, F.posexplode(name).alias("__pos", "__item"))
    fields = df.schema[name].dataType.elementType.fieldNames()
    return exploded.select(
        *keep,
        (F.col("__pos") + 1).alias(position),
        *[F.col("__item")[f].alias(f) for f in fields],
    )


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number all rows from 1 in a global order without a single-task window.

    The rows are range-partitioned on the order and sorted within each
    partition; ``monotonically_increasing_id`` then holds the partition index
    in its upper bits and the row's place in the partition in its lower 33
    bits.  The tagged rows are written once as a table in the shared folder
    and read back, so the per-partition counts and the numbered rows come from
    one fixed partitioning (and survive lost executors).  Each partition's offset is the
    count of rows in the partitions before it; only one row per partition goes
    through that small window.  The order must be total (no ties) for the
    numbering to be deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = write_table(ranged.withColumn("__id", F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftrightunsigned(F.col("__id"), 33)
    local = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    position = (F.col("__offset") + local + F.lit(1)).cast("bigint")
    return numbered.withColumn(name, position).drop("__part", "__offset", "__id")


def order_by_case(df: DataFrame) -> DataFrame:
    """Ascending by case number."""
    return df.orderBy("case_id")


def order_by_description(df: DataFrame) -> DataFrame:
    """By support description in binary order with nulls first, then by bounds."""
    return df.orderBy(
        F.col("support_name").asc_nulls_first(),
        F.col("period_start").asc_nulls_first(),
        F.col("period_end").asc_nulls_first(),
    )
