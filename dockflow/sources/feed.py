"""Archived feed pages: page choice, stop rule and typed records.

A poll of one feed shard is a set of page requests ``?limit=L&offset=k``.
The sequential scan reads offsets 0, L, 2L, ... and stops after the first
short page. Over archived pages the same decision is a set computation per
poll: the counted page of each offset is its latest successful fetch, and
the stop is the first short or unreadable page before the first offset with
no counted page. Everything runs on executors: pages are grouped by poll,
summarised in one aggregation and joined back; records are exploded from the
bodies and typed with ``VARIANT`` so a JSON integer can be told from text,
a fraction or an exponent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.flags import parse_yes_flag
from dockflow.operators.dedup import keep_greatest

POLL_KEYS = ["feed", "endpoint", "batch_stamp"]

# Integer fields of the feed records, by feed.
INTEGER_FIELDS = {
    "availability": ["numbikesavailable", "numdocksavailable", "mechanical", "ebike", "capacity"],
    "stations": ["capacity"],
}

# Feed field -> column of the raw availability table, in table order.
AVAILABILITY_MAPPING = [
    ("stationcode", "stationcode", "string"),
    ("name", "name", "string"),
    ("num_bikes_available", "numbikesavailable", "int"),
    ("num_docks_available", "numdocksavailable", "int"),
    ("mechanical", "mechanical", "int"),
    ("ebike", "ebike", "int"),
    ("is_installed", "is_installed", "flag"),
    ("is_renting", "is_renting", "flag"),
    ("is_returning", "is_returning", "flag"),
    ("lon", "coordonnees_geo.lon", "coordinate"),
    ("lat", "coordonnees_geo.lat", "coordinate"),
    ("last_reported", "duedate", "string"),
    ("arrondissement", "nom_arrondissement_communes", "string"),
    ("capacity", "capacity", "int"),
]

# Feed field -> column of the raw station table, in table order.
STATION_MAPPING = [
    ("stationcode", "stationcode", "string"),
    ("name", "name", "string"),
    ("capacity", "capacity", "int"),
    ("lon", "coordonnees_geo.lon", "coordinate"),
    ("lat", "coordonnees_geo.lat", "coordinate"),
    ("station_opening_hours", "station_opening_hours", "string"),
]

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _field(record: Column, path: str) -> Column:
    return F.variant_get(record, f"$.{path}", "variant")


def json_type(value: Column) -> Column:
    """JSON type of a variant value: string, boolean, number, null, object,
    array, or missing for an absent field."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), "missing")
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.rlike(_NUMERIC_TYPES), "number")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def is_wrongly_typed_integer(value: Column) -> Column:
    """Present, not null and not a JSON integer (text, boolean, a number with
    a fraction or exponent, object or list)."""
    t = F.schema_of_variant(value)
    return value.isNotNull() & (t != "VOID") & ~t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``readable`` (body is JSON), ``records`` (result texts) and
    ``n_results`` to each page. A missing or non-list ``results`` is empty."""
    parsed = F.try_parse_json(F.col("body"))
    texts = F.from_json(F.col("body"), "struct<results: array<string>>").getField("results")
    readable = parsed.isNotNull()
    return (
        pages.withColumn("readable", readable)
        .withColumn("records", F.when(readable, F.coalesce(texts, F.array().cast("array<string>"))))
        .withColumn("n_results", F.size("records"))
        .withColumn(
            "total_count",
            F.when(readable, F.try_variant_get(parsed, "$.total_count", "bigint")),
        )
    )


def counted_pages(pages: DataFrame) -> DataFrame:
    """Per poll and requested offset, the page that counts: the successful
    (HTTP 200) fetch landed last, then the greatest page id."""
    ok = pages.where((F.col("http_status") == 200) & (F.col("feed_offset") % F.col("page_limit") == 0))
    return keep_greatest(ok, [*POLL_KEYS, "feed_offset"], ["landed_at", "page_id"])


def select_pages(pages: DataFrame) -> DataFrame:
    """The pages each poll's scan reads, with the outcome of the poll.

    Adds ``page_index`` (offset / limit), ``is_last`` (the page where the
    scan stopped) and, per poll, ``poll_reason``: null when the scan ends on
    a short page, ``missing_page`` when an offset before the stop has no
    counted page, ``unreadable_page`` when the stop page is not JSON.
    """
    counted = parse_pages(counted_pages(pages)).withColumn(
        "page_index", (F.col("feed_offset") / F.col("page_limit")).cast("int")
    )
    terminal = ~F.col("readable") | (F.col("n_results") < F.col("page_limit"))
    first_missing = F.aggregate(
        F.array_sort(F.collect_set("page_index")), F.lit(0),
        lambda acc, x: F.when(x == acc, acc + 1).otherwise(acc),
    )
    polls = counted.groupBy(*POLL_KEYS).agg(
        first_missing.alias("_first_missing"),
        F.min(F.when(terminal, F.col("page_index"))).alias("_first_terminal"),
        F.min(F.when(~F.col("readable"), F.col("page_index"))).alias("_first_unreadable"),
    )
    stops_on_page = F.col("_first_terminal").isNotNull() & (
        F.col("_first_terminal") < F.col("_first_missing")
    )
    stop_index = F.when(stops_on_page, F.col("_first_terminal")).otherwise(F.col("_first_missing") - 1)
    reason = (
        F.when(~stops_on_page, F.lit("missing_page"))
        .when(F.col("_first_unreadable") == F.col("_first_terminal"), F.lit("unreadable_page"))
    )
    return (
        counted.join(polls, POLL_KEYS)
        .where(F.col("page_index") <= stop_index)
        .withColumn("is_last", stops_on_page & (F.col("page_index") == F.col("_first_terminal")))
        .withColumn("poll_reason", reason)
        .drop("_first_missing", "_first_terminal", "_first_unreadable")
    )


def poll_outcomes(pages: DataFrame) -> DataFrame:
    """One row per poll seen in the pages with ``poll_reason`` (null when the
    scan completes). Polls with no counted page at all fail as missing."""
    polls = pages.select(*POLL_KEYS).distinct()
    selected = select_pages(pages).groupBy(*POLL_KEYS).agg(F.max("poll_reason").alias("poll_reason"),
                                                           F.lit(True).alias("_seen"))
    return polls.join(selected, POLL_KEYS, "left").select(
        *POLL_KEYS,
        F.when(F.col("_seen").isNull(), F.lit("missing_page")).otherwise(F.col("poll_reason")).alias("poll_reason"),
    )


def explode_records(selected: DataFrame) -> DataFrame:
    """One row per record of the selected pages: ``record_index`` (position in
    the page's results), ``record_text`` and ``record`` (as VARIANT, null for
    a result that is no JSON value of its own, such as a bare string)."""
    return (
        selected.select(*POLL_KEYS, "page_id", "feed_offset", "page_index", "poll_reason",
                        F.posexplode("records").alias("record_index", "record_text"))
        .withColumn("record", F.try_parse_json(F.col("record_text")))
    )


def map_column(record: Column, path: str, kind: str) -> Column:
    value = _field(record, path)
    if kind == "string":
        return F.try_variant_get(record, f"$.{path}", "string")
    if kind == "int":
        return F.try_variant_get(record, f"$.{path}", "int")
    if kind == "flag":
        return parse_yes_flag(F.when(F.schema_of_variant(value) == "STRING",
                                     F.try_variant_get(record, f"$.{path}", "string")))
    if kind == "coordinate":
        numeric = F.schema_of_variant(value).rlike(_NUMERIC_TYPES)
        return F.when(numeric, F.try_variant_get(record, f"$.{path}", "double"))
    raise ValueError(kind)


def typed_records(records: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Map VARIANT records to table columns; missing fields give null."""
    record = F.col("record")
    cols = [map_column(record, path, kind).alias(name) for name, path, kind in mapping]
    return records.select(*POLL_KEYS, "page_index", "record_index", *cols,
                          F.col("batch_stamp").alias("timestamp"))


def type_failures(records: DataFrame, feed: str) -> DataFrame:
    """Polls with a result that is no JSON object or has a wrongly typed integer field."""
    bad = [is_wrongly_typed_integer(_field(F.col("record"), f)) for f in INTEGER_FIELDS[feed]]
    any_bad = ~F.coalesce(F.schema_of_variant("record").startswith("OBJECT"), F.lit(False))
    for b in bad:
        any_bad = any_bad | b
    return records.where(any_bad).select(*POLL_KEYS).distinct().withColumn("_bad_type", F.lit(True))
