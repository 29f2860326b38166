"""Looking after the feeds: what failed polls still hold, and how the records' format changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.feed_text import count_field_types, intact_results
from dockflow.functions.timecols import poll_time, utc_date
from dockflow.plans.network import read_shard_pages
from dockflow.schemas import AVAILABILITY_COLUMNS
from dockflow.session import materialise, work_path
from dockflow.sinks.parquet import overwrite_parquet
from dockflow.sources.feed import AVAILABILITY_MAPPING, POLL_KEYS, map_column
from dockflow.sources.polls import PAGE_FACTS, decide_pages, read_pages
from dockflow.sources.tables import read_feed_pages


def integer_in_any_notation(value: Column) -> Column:
    """A VARIANT value as an int if it is a whole number, however written (``12``, ``12.0``, ``"12"``).

    Anything else, and what an int can't hold, gives null.
    """
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind == "DOUBLE", F.when(number == F.rint(number), F.try_variant_get(value, "$", "int")))
        .when(kind.isin("STRING", "BIGINT") | kind.startswith("DECIMAL"), F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int")))
    )


def salvage_polls(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records that arrived intact in availability polls which ingest rejects, and a report on these polls.

    All offsets count, also those after a missing or broken page. Of a body that
    breaks off, the records before the break are taken. A wrongly written count
    becomes null and its record stays. The report has one row per failed poll:
    ``reason``, ``n_recovered``, and ``n_missing`` of the feed's own total, null if
    no page tells the total.
    """
    pages = pages.where(F.col("feed") == "availability")
    decided = materialise(decide_pages(read_pages(pages).select(*PAGE_FACTS)), "page-decisions").where("reason is not null")
    chosen = decided.where("page_index is not null").select(*POLL_KEYS, "page_id")
    # Only the pages of failed polls are read again.
    found = materialise(
        pages.join(chosen, [*POLL_KEYS, "page_id"], "left_semi").select(*POLL_KEYS, "page_id", intact_results("body").alias("intact")),
        "intact-results",
    )
    records = (
        found.select(*POLL_KEYS, "page_id", F.posexplode("intact.results").alias("record_index", "text"))
        .withColumn("record", F.try_parse_json("text"))
        .where(F.schema_of_variant("record").startswith("OBJECT"))
    )
    typed = [
        (integer_in_any_notation(F.variant_get("record", f"$.{path}", "variant")) if kind == "int"
         else map_column(F.col("record"), path, kind)).alias(name)
        for name, path, kind in AVAILABILITY_MAPPING
    ]
    rows = records.select("page_id", "record_index", "endpoint", *typed, F.col("batch_stamp").alias("timestamp"))

    recovered = records.groupBy(*POLL_KEYS).agg(F.count(F.lit(1)).alias("n_recovered"))
    totals = found.groupBy(*POLL_KEYS).agg(F.max("intact.total_count").alias("total_count"))
    n_recovered = F.coalesce("n_recovered", F.lit(0))
    report = (
        decided.groupBy(*POLL_KEYS).agg(F.max("reason").alias("reason"))
        .join(recovered, POLL_KEYS, "left").join(totals, POLL_KEYS, "left")
        .select(
            "endpoint", "batch_stamp", "reason", n_recovered.alias("n_recovered"),
            F.when(F.col("total_count").isNotNull(), F.greatest(F.col("total_count") - n_recovered, F.lit(0))).alias("n_missing"),
        )
    )
    return rows, report


def salvage_failed_polls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what failed polls still hold to ``out_dir/rows`` and the report to ``out_dir/polls``; returns the rows."""
    out_dir = out_dir or work_path(spark, "salvaged-polls")
    rows, report = salvage_polls(read_shard_pages(spark, data_dir))
    overwrite_parquet(rows.select("page_id", "record_index", "endpoint", *AVAILABILITY_COLUMNS), f"{out_dir}/rows")
    overwrite_parquet(report, f"{out_dir}/polls")
    return spark.read.parquet(f"{out_dir}/rows")


def field_drift(pages: DataFrame) -> DataFrame:
    """Share of each feed's records with each field and JSON type, per day and on the feed's day before.

    A field that vanished has one more row, with no records, on the first day without it.
    """
    read = pages.where("http_status = 200").select("feed", utc_date(poll_time(F.col("batch_stamp"))).alias("day"), "body")
    counted = read.where("day is not null").mapInPandas(
        count_field_types, "feed string, day date, field string, json_type string, n long"
    )
    # A few rows per feed and day from here on.
    counts = materialise(counted.groupBy("feed", "day", "field", "json_type").agg(F.sum("n").alias("n")), "field-counts")
    days = Window.partitionBy("feed").orderBy("day")
    totals = counts.where("field is null").select(
        "feed", "day", F.col("n").alias("n_all"), F.lag("n").over(days).alias("n_all_before"), F.lead("day").over(days).alias("next_day"),
    )
    fields = counts.where("field is not null").join(totals.select("feed", "day", "next_day"), ["feed", "day"])
    both = fields.select("feed", "day", "field", "json_type", "n", F.lit(0).cast("long").alias("n_before")).unionByName(
        fields.where("next_day is not null").select(
            "feed", F.col("next_day").alias("day"), "field", "json_type", F.lit(0).cast("long").alias("n"), F.col("n").alias("n_before")
        )
    )
    return (
        both.groupBy("feed", "day", "field", "json_type").agg(F.sum("n").alias("n_records"), F.sum("n_before").alias("n_before"))
        .join(totals, ["feed", "day"])
        .select(
            "feed", "day", "field", "json_type", "n_records", (F.col("n_records") / F.col("n_all")).alias("share"),
            (F.col("n_before") / F.col("n_all_before")).alias("prev_share"),
        )
    )


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, which fields and types the records of all archived pages carry."""
    return field_drift(read_feed_pages(spark, data_dir).unionByName(read_shard_pages(spark, data_dir)))
