"""Reports that watch the sources: late complaints, implausible measures and rising problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorstar.functions import normalize_key, strip_ws, to_number
from motorstar.plans import inputs
from motorstar.session import ensure_checkpoint_dir, new_work_dir
from motorstar.sinks.layers import Lake

#: A complaint that took longer than two weekly refreshes to land is late.
LATE_AFTER_DAYS = 14
#: The value of co2 that stands for "not available".
CO2_UNKNOWN = -1
MAX_MILEAGE = 200
MILEAGE_COLUMNS = {"city": "city08", "highway": "highway08", "combined": "comb08"}


def compact_date(column: str) -> Column:
    """Read ``YYYYMMDD`` text as a date; null if it is not one."""
    text = strip_ws(column)
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike("^[0-9]{8}$"), parts.try_cast("date"))


def complaints_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(inputs.complaint_records(spark, folder))


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per make and landing week with late records: how many landed, how many of them late, and how late.

    Each record counts at its earliest landing. Records without a valid date of
    receipt take no part.
    """
    first = records.groupBy("record_id").agg(
        F.min("landed_at").cast("date").alias("landed"),
        F.min_by(F.struct("make", "complaint_id", "date_received"), "landed_at").alias("r"))
    delays = first.select(
        normalize_key("r.make").alias("make"), F.trunc("landed", "week").alias("landed_week"), "r.complaint_id",
        F.date_diff("landed", compact_date("r.date_received")).alias("delay")).where("delay IS NOT NULL")
    late = F.col("delay") > LATE_AFTER_DAYS
    return delays.groupBy("make", "landed_week").agg(
        F.count("*").alias("records"),
        F.count_if(late).alias("late_records"),
        F.countDistinct(F.when(late, F.col("complaint_id"))).alias("late_complaints"),
        F.max("delay").alias("longest_delay")).where("late_records > 0")


def fuel_economy_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outlying rows per make over the current file and all its editions; the rows themselves go to quarantine."""
    checked = with_outliers(inputs.fuel_economy(spark, folder).unionByName(
        inputs.read_table(spark, folder, "fuel_economy_releases"), allowMissingColumns=True))
    lake = Lake(spark, new_work_dir(spark, "outliers"))
    lake.write(checked.where(F.size("outliers") > 0), "quarantine", "fuel_economy")
    return outliers_by_make(checked)


def with_outliers(editions: DataFrame) -> DataFrame:
    """One row per id and edition, with the names of its implausible measures in ``outliers``."""
    co2 = to_number("co2")
    off = {"co2": (co2 < 0) & (co2 != CO2_UNKNOWN)} | {
        name: to_number(column) > MAX_MILEAGE for name, column in MILEAGE_COLUMNS.items()}
    return editions.dropDuplicates(["id", "released_at"]).withColumn(
        "outliers", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in off.items()])))


def outliers_by_make(checked: DataFrame) -> DataFrame:
    """Per make with an outlying row: rows checked, outlying rows, and those off by each measure."""
    return checked.groupBy(normalize_key("make").alias("make")).agg(
        F.count("*").alias("rows_checked"),
        F.count_if(F.size("outliers") > 0).alias("outlier_rows"),
        *[F.count_if(F.array_contains("outliers", name)).alias(f"{name}_outliers")
          for name in ("co2", *MILEAGE_COLUMNS)]).where("outlier_rows > 0")


def complaints_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return monthly_trend(inputs.complaint_records(spark, folder))


def monthly_trend(records: DataFrame) -> DataFrame:
    """Complaints per make, component and month beside the monthly mean of the twelve months before.

    Complaints are counted by distinct id, so copies and re-sent records need no
    removal first. There is no mean in the first twelve months of the data.
    """
    monthly = (records
               .select(normalize_key("make").alias("make"), normalize_key("component").alias("component"),
                       F.trunc(compact_date("date_received"), "month").alias("month"), "complaint_id")
               .dropna()
               .groupBy("make", "component", "month").agg(F.countDistinct("complaint_id").alias("complaints"))
               .withColumn("_number", 12 * F.year("month") + F.month("month"))
               .checkpoint())
    earliest = monthly.agg(F.min("_number")).first()[0]
    year_before = Window.partitionBy("make", "component").orderBy("_number").rangeBetween(-12, -1)
    mean = F.coalesce(F.sum("complaints").over(year_before), F.lit(0)) / 12
    return (monthly
            .withColumn("prior_mean", F.when(F.col("_number") - F.lit(earliest) >= 12, mean))
            .withColumn("ratio", F.when(F.col("prior_mean") > 0, F.col("complaints") / F.col("prior_mean")))
            .drop("_number"))
