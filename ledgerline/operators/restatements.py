"""Spending as it was known at the end of every month.

Districts correct files, send them late or send old ones again.  A report of
each month's state shows what later files restated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.labels import clean_labels, load_catalog
from ledgerline.functions.numeric import missing_as_null
from ledgerline.sources.uploads import checked_records, kind_columns

MICROS_A_DAY = 86_400_000_000
VERSION = ("received_at", "upload_id", "record_no")


def utc_month(time: Column) -> Column:
    """First day of the UTC month of ``time``, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(MICROS_A_DAY)).cast("int")), "month")


def monthly_versions(uploads: DataFrame, kind: str = "train") -> DataFrame:
    """Every line's version at the end of each month that changed it.

    ``since`` is that month, ``until`` the month in which a later version took its
    place, or null for the latest version.
    """
    valid = checked_records(uploads.filter(F.col("kind") == kind), kind_columns(kind)).filter("reason is null")
    content = F.struct(schema.DISTRICT, "total", *(schema.LABEL_COLUMNS if kind == "train" else ()))
    last = valid.groupBy(schema.KEY, utc_month(F.col("received_at")).alias("since")).agg(
        F.max_by(content, F.struct(*VERSION)).alias("kept")
    )
    following = F.lead("since").over(Window.partitionBy(schema.KEY).orderBy("since"))
    return last.withColumn("until", following).select(schema.KEY, "since", "until", "kept.*")


def spending_as_reported(uploads: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """(month, district_id, label_group, label_value, n_lines, amount) for every month of uploads.

    A month counts each known line once, by the version that was the latest then.
    Versions are added up before they are repeated for the months in which they
    held, so the rows grow with districts and months, not with lines.
    """
    train = uploads.filter("kind = 'train'")
    last = train.agg(utc_month(F.max("received_at"))).first()[0]
    labelled = clean_labels(monthly_versions(train), load_catalog(catalog_df))
    cells = [F.struct(F.lit(g).alias("label_group"), F.col(g).alias("label_value")) for g in schema.LABEL_COLUMNS]
    amount = F.coalesce(missing_as_null(F.col("total")), F.lit(0.0)).alias("amount")
    held = (
        labelled.select(schema.DISTRICT, "since", "until", amount, F.inline(F.array(*cells)))
        .groupBy(schema.DISTRICT, "since", "until", "label_group", "label_value")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    )
    end = F.coalesce(F.add_months("until", -1), F.lit(last).cast("date"))
    months = F.explode(F.sequence("since", end, F.expr("interval 1 month"))).alias("month")
    return (
        held.select(months, schema.DISTRICT, "label_group", "label_value", "n", "amount")
        .groupBy("month", schema.DISTRICT, "label_group", "label_value")
        .agg(F.sum("n").alias("n_lines"), F.round(F.sum("amount"), 2).alias("amount"))
    )
