"""Trip documents: nesting raw trips, backfilling derived fields, and counting by tag and time.

Stored documents are JSON text (``doc_id``, ``body``). A date is written
``{"$date": "<ISO text>"}``; a field may also be a string, a number, an
explicit null or absent. Bodies are read once into a variant (``v``) and every
field is taken from it, so absent and null stay apart.

Backfill fills two derived fields on documents whose pickup time is a date
inside a window: ``meta.time_bucket`` (pickup truncated to the UTC hour) and
``trip_id`` (``<pickup ISO ms>:<pickup zone>:<dropoff zone>:<fare>``). A field
already present, even as null, is never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.functions import variant as V
from lantern.functions.geo import EARTH_RADIUS_M, haversine_m
from lantern.functions.text import integer_text, number_text, or_na
from lantern.functions.time import hour_start, iso_millis, micros_to_millis_timestamp, parse_time_text

PICKUP_TIME = "$.pickup.time"
DROPOFF_TIME = "$.dropoff.time"


# ---------------------------------------------------------------- reading fields


def parse_documents(raw: DataFrame) -> DataFrame:
    """``doc_id``, ``body`` and the parsed body ``v``.

    The parse sits in a one-row generator: filters on fields of ``v`` are not
    pushed beneath it, so no filter parses a body a second time.
    """
    parsed = F.struct(F.col("doc_id"), F.col("body"), V.parse(F.col("body")).alias("v"))
    return raw.select(F.inline(F.array(parsed)))


def field(path: str, v: str = "v") -> Column:
    return V.get(F.col(v), path)


def pickup_instant(v: str = "v") -> Column:
    """The pickup instant when ``pickup.time`` is a date, else NULL."""
    return V.date_at(F.col(v), PICKUP_TIME)


def pickup_zone(v: str = "v") -> Column:
    """The pickup zone when it is stored as a whole number, else NULL."""
    path = "$.pickup.location_id"
    number = V.get_as(F.col(v), path, "double")
    stored = ~F.schema_of_variant(V.get(F.col(v), path)).isin("STRING", "BOOLEAN")
    return F.when(stored & (number == F.floor(number)), number.try_cast("int"))


def pickup_type(v: str = "v") -> Column:
    """Runtime type of ``pickup.time``: date, string, null, missing, or a JSON type name."""
    return V.type_name(field(PICKUP_TIME, v))


def time_to_utc(x: Column) -> Column:
    """A date or time text as a UTC instant; other strings, null and absent give NULL."""
    return F.when(V.is_date(x), V.date_value(x)).when(
        F.schema_of_variant(x) == "STRING", parse_time_text(V.get_as(x, "$", "string"))
    )


def tag(v: str = "v") -> tuple[Column, Column]:
    """Partition tag (year, month): ``meta.partition`` when present, else ``meta.year``/``meta.month``."""
    has_partition = field("$.meta.partition", v).isNotNull()
    year = F.when(has_partition, V.as_tag_number(field("$.meta.partition.year", v))).otherwise(
        V.as_tag_number(field("$.meta.year", v))
    )
    month = F.when(has_partition, V.as_tag_number(field("$.meta.partition.month", v))).otherwise(
        V.as_tag_number(field("$.meta.month", v))
    )
    return year, month


def in_range(ts: Column, start, end) -> Column:
    """``start <= ts < end``; FALSE for a NULL instant."""
    return F.coalesce((ts >= _ts(start)) & (ts < _ts(end)), F.lit(False))


def time_range_filter(docs: DataFrame, path: str, start, end) -> DataFrame:
    """Documents whose date at ``path`` (such as ``$.pickup.time``) lies in ``[start, end)``."""
    return docs.where(in_range(V.date_value(field(path)), start, end))


def partition_meta_filter(docs: DataFrame, year: int, month: int) -> DataFrame:
    """Documents tagged (year, month), tags stored as integers or digit strings alike."""
    return docs.where(_tagged(year, month))


def _ts(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x).cast("timestamp")


# ---------------------------------------------------------------- extent and window


def time_extent(docs: DataFrame) -> DataFrame:
    """One row: earliest dated pickup, and the latest plus one day as an exclusive end."""
    p = pickup_instant()
    return docs.agg(F.min(p).alias("start"), (F.max(p) + F.expr("INTERVAL 1 DAY")).alias("end"))


def extent_window(docs: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Backfill window of the whole collection: the UTC month start of the extent's start, to its end.

    Fails when no document has a dated pickup.
    """
    row = time_extent(docs).first()
    if row is None or row["start"] is None:
        raise ValueError("no document has a pickup time of type date")
    return floor_month(row["start"]), row["end"]


def floor_month(t: dt.datetime) -> dt.datetime:
    return t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def month_starts(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Calendar months from ``floor_month(start)`` up to ``end``: ``month_start``, ``month_end`` (cut at end)."""
    s = F.lit(floor_month(start)).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    months = spark.range(1).select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.where(F.col("month_start") < e).select(
        "month_start", F.least(F.col("month_start") + F.expr("INTERVAL 1 MONTH"), e).alias("month_end")
    )


# ---------------------------------------------------------------- backfill


def trip_key(pickup: Column, pickup_zone: Column, dropoff_zone: Column, fare: Column) -> Column:
    """``<pickup ISO ms UTC>:<pickup zone>:<dropoff zone>:<fare>`` with ``na`` for NULL parts."""
    return F.concat_ws(":", iso_millis(pickup), or_na(pickup_zone), or_na(dropoff_zone), or_na(fare))


def _date_json(ts: Column) -> Column:
    return F.concat(F.lit('{"$date": "'), iso_millis(ts), F.lit('"}'))


def _append_member(body: Column, member: Column) -> Column:
    """Insert ``"key": value`` text as the last member of a JSON object's text."""
    trimmed = F.rtrim(body, F.lit(" \t\r\n"))
    head = F.substring(trimmed, F.lit(1), F.length(trimmed) - 1)
    return F.concat(head, F.when(trimmed.rlike(r"^\s*\{\s*\}$"), F.lit("")).otherwise(F.lit(", ")), member, F.lit("}"))


def _up_to_meta(depth: int = 3) -> str:
    """Pattern for a document's text up to the value of its own ``meta``, if that is an object or null.

    Members before it are skipped whole, so a ``meta`` inside another field or a
    text is never taken for it. It covers values nested up to ``depth`` deep;
    :func:`_deep_lead` reads the few documents with deeper ones.
    """
    text = r'"(?:[^"\\]|\\.)*+"'
    nested = r"[{\[]\s*[}\]]"
    for _ in range(depth):
        nested = rf'[{{\[](?:[^{{}}\[\]"]|{text}|{nested})*+[}}\]]'
    value = rf'(?:{text}|{nested}|[^\s,{{}}\[\]"]++)'
    return rf'^\s*\{{(?:\s*+(?!"meta"\s*:){text}\s*:\s*{value}\s*,)*+\s*"meta"\s*:\s*(?=\{{|null)'


def _deep_lead(body: Column) -> Column:
    """The text up to the value of a document's own ``meta``, whatever stands before it; empty if that is no object or null."""
    tokens = F.regexp_extract_all(body, F.lit(r'"(?:[^"\\]|\\.)*+"|[{}\[\]]|[^"{}\[\]]++'), 0)
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("done"), F.lit(False).alias("named"), F.lit(0).alias("lead"))
    colon = lambda token: F.length(F.regexp_extract(token, r"^\s*:\s*", 0))

    def step(at: Column, token: Column) -> Column:
        depth = at["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        found = at["named"] & (colon(token) > 0)
        return F.struct(depth.alias("depth"), (at["done"] + F.length(token)).alias("done"),
                        ((at["depth"] == 1) & (token == '"meta"')).alias("named"),
                        F.when(found, at["done"] + colon(token)).otherwise(at["lead"]).alias("lead"))

    lead = F.aggregate(tokens, start, step, lambda at: at["lead"])
    rest = F.substring(body, lead + 1, F.lit(4))
    return F.when(rest.startswith("{") | (rest == "null"), F.substring(body, F.lit(1), lead)).otherwise("")


def _add_to_meta(body: Column, lead: Column, member: Column) -> Column:
    """Insert ``member`` into the ``meta`` object that follows ``lead``; a null becomes an object, other values stay."""
    rest = F.substring(body, F.length(lead) + 1, F.length(body))
    comma = F.when(rest.rlike(r"^\{\s*\}"), F.lit("")).otherwise(F.lit(", "))
    return (
        F.when(lead == "", body)
        .when(rest.startswith("null"), F.concat(lead, F.lit("{"), member, F.lit("}"), F.substring(rest, F.lit(5), F.length(rest))))
        .otherwise(F.concat(lead, F.lit("{"), member, comma, F.substring(rest, F.lit(2), F.length(rest))))
    )


def backfill_time_bucket(docs: DataFrame, start, end) -> DataFrame:
    """Fill only ``meta.time_bucket`` (pickup truncated to the UTC hour) in ``[start, end)``."""
    return backfill(docs, start, end, trip_ids=False)


def backfill_trip_id(docs: DataFrame, start, end) -> DataFrame:
    """Fill only ``trip_id`` in ``[start, end)``."""
    return backfill(docs, start, end, buckets=False)


def backfill(docs: DataFrame, start=None, end=None, buckets: bool = True, trip_ids: bool = True) -> DataFrame:
    """Fill ``meta.time_bucket`` and ``trip_id`` on documents with a dated pickup in ``[start, end)``.

    Without bounds the window is the collection's own extent (the month start
    of the earliest dated pickup to the latest plus one day), which holds every
    dated pickup, so no pass over the data is needed to find it.

    Input: ``parse_documents`` output. Output columns: ``doc_id``, ``body`` (the
    document text with the filled fields inserted, byte-for-byte unchanged
    otherwise), ``v``, ``time_bucket``, ``trip_id`` (the field values after the
    backfill), ``qualifies``, ``tb_missing``, ``id_missing``, ``tb_filled``,
    ``id_filled``. Projections only, no shuffle; running it again on its own
    output changes nothing. A null ``meta`` becomes an object; one that is a
    text, number or array stays, and its bucket is only returned.
    """
    # Read every field once; the text building below only combines plain columns.
    fields = docs.select(
        "doc_id",
        "body",
        "v",
        pickup_instant().alias("_p"),
        field("$.meta.time_bucket").alias("_tb"),
        field("$.trip_id").alias("_id"),
        field("$.meta").alias("_meta"),
        V.value_text(field("$.pickup.location_id")).alias("_pz"),
        V.value_text(field("$.dropoff.location_id")).alias("_dz"),
        V.value_text(field("$.fare_amount")).alias("_fare"),
    )
    flags = fields.select(
        "*",
        (F.col("_p").isNotNull() if start is None else in_range(F.col("_p"), start, end)).alias("qualifies"),
        F.col("_tb").isNull().alias("tb_missing"),
        F.col("_id").isNull().alias("id_missing"),
    ).select(
        "*",
        (F.col("qualifies") & F.col("tb_missing") & F.lit(buckets)).alias("tb_filled"),
        (F.col("qualifies") & F.col("id_missing") & F.lit(trip_ids)).alias("id_filled"),
        hour_start(F.col("_p")).alias("_tb_new"),
        trip_key(F.col("_p"), F.col("_pz"), F.col("_dz"), F.col("_fare")).alias("_id_new"),
    ).withColumn("_lead", F.when(F.col("tb_filled") & F.col("_meta").isNotNull(), F.regexp_extract("body", _up_to_meta(), 0))) \
        .withColumn("_lead", F.when(F.col("_lead") == "", _deep_lead(F.col("body"))).otherwise(F.col("_lead")))
    tb_member = F.concat(F.lit('"time_bucket": '), _date_json(F.col("_tb_new")))
    body = F.col("body")
    with_tb = (
        F.when(F.col("_lead").isNotNull(), _add_to_meta(body, F.col("_lead"), tb_member))
        .when(F.col("tb_filled"), _append_member(body, F.concat(F.lit('"meta": {'), tb_member, F.lit("}"))))
        .otherwise(body)
    )
    id_json = F.to_json(F.struct(F.col("_id_new").alias("trip_id")))
    id_member = F.concat(F.lit('"trip_id": '), F.substring(id_json, F.lit(12), F.length(id_json) - 12))
    staged = flags.select("*", with_tb.alias("_body_tb"))
    new_body = F.when(F.col("id_filled"), _append_member(F.col("_body_tb"), id_member)).otherwise(F.col("_body_tb"))
    existing_tb = F.coalesce(V.date_value(F.col("_tb")), time_to_utc(F.col("_tb")))
    return staged.select(
        "doc_id",
        new_body.alias("body"),
        "v",
        F.when(~F.col("tb_missing"), existing_tb).when(F.col("tb_filled"), F.col("_tb_new")).alias("time_bucket"),
        F.when(~F.col("id_missing"), V.value_text(F.col("_id"))).when(F.col("id_filled"), F.col("_id_new"))
        .alias("trip_id"),
        "qualifies",
        "tb_missing",
        "id_missing",
        "tb_filled",
        "id_filled",
    )


def backfill_report(spark: SparkSession, docs: DataFrame, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> DataFrame:
    """Per calendar month of the window: dated documents, missing and filled buckets and ids, then totals.

    Months run from the month of ``start`` to ``end`` (the last one cut at
    ``end``); empty months show zeros. A last row with NULL bounds sums every
    count. Filled equals missing by construction. Without bounds the window is
    the collection's own extent, found from the per-month aggregate itself, so
    the documents are read once.
    """
    dated = docs.select(pickup_instant().alias("p"), field("$.meta.time_bucket").isNull().alias("tb_missing"),
                        field("$.trip_id").isNull().alias("id_missing"))
    dated = dated.where(F.col("p").isNotNull() if start is None else in_range(F.col("p"), start, end))
    per_month = (
        dated.groupBy(F.date_trunc("month", F.col("p")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if("tb_missing").alias("tb_missing"),
            F.count_if("id_missing").alias("id_missing"),
            F.max("p").alias("_last"),
        )
        .select("month_start", "total", "tb_missing", F.col("tb_missing").alias("tb_filled"), "id_missing",
                F.col("id_missing").alias("id_filled"), "_last")
    )
    if start is None:
        # One row per month that has documents: the bounds come from that small table.
        bounds = per_month.agg(F.min("month_start").alias("s"), (F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("e"))
        months = bounds.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 MONTH"))).alias("month_start"), "e")
        months = months.where(F.col("month_start") < F.col("e")).select(
            "month_start", F.least(F.col("month_start") + F.expr("INTERVAL 1 MONTH"), F.col("e")).alias("month_end"))
    else:
        months = month_starts(spark, start, end)
    counts = ["total", "tb_missing", "tb_filled", "id_missing", "id_filled"]
    rows = months.join(per_month.drop("_last"), "month_start", "left").select(
        "month_start", "month_end", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    totals = rows.agg(*[F.sum(c).cast("long").alias(c) for c in counts]).select(
        F.lit(None).cast("timestamp").alias("month_start"), F.lit(None).cast("timestamp").alias("month_end"), *counts
    )
    return rows.unionByName(totals).orderBy(F.col("month_start").asc_nulls_last())


# ---------------------------------------------------------------- lookups and reports


def time_to_utc_columns(docs: DataFrame) -> DataFrame:
    """``doc_id`` with pickup and dropoff times normalised to UTC instants or NULL."""
    return docs.select(
        "doc_id",
        time_to_utc(field(PICKUP_TIME)).alias("pickup_time"),
        time_to_utc(field(DROPOFF_TIME)).alias("dropoff_time"),
    )


def location_lookup(docs: DataFrame, location_id: int, start, end) -> DataFrame:
    """Documents picked up in one zone with a dated pickup in ``[start, end)``; the zone must be stored as that number."""
    p = pickup_instant()
    return docs.where((pickup_zone() == F.lit(location_id)) & in_range(p, start, end)).select(
        "doc_id",
        p.alias("pickup_time"),
        V.get_as(F.col("v"), "$.dropoff.location_id", "int").alias("dropoff_location_id"),
        V.get_as(F.col("v"), "$.passenger_count", "int").alias("passenger_count"),
        V.get_as(F.col("v"), "$.fare_amount", "double").alias("fare_amount"),
    )


def geo_nearest(docs: DataFrame, lon: float = -73.9855, lat: float = 40.7580, k: int = 1,
                radius: float = EARTH_RADIUS_M) -> DataFrame:
    """The ``k`` documents whose numeric ``pickup.loc`` coordinates lie nearest ``(lon, lat)``.

    Distance ``d`` is great-circle metres; ties go to the smaller ``doc_id``.
    ``orderBy`` + ``limit`` plans as a per-partition top-k merged once.
    """
    coords = field("$.pickup.loc.coordinates")
    numeric = F.schema_of_variant(V.get(coords, "$[0]")).isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | \
        F.schema_of_variant(V.get(coords, "$[0]")).startswith("DECIMAL")
    numeric_lat = F.schema_of_variant(V.get(coords, "$[1]")).isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | \
        F.schema_of_variant(V.get(coords, "$[1]")).startswith("DECIMAL")
    pts = docs.select(
        "doc_id",
        F.when(numeric & numeric_lat, V.get_as(coords, "$[0]", "double")).alias("lon"),
        F.when(numeric & numeric_lat, V.get_as(coords, "$[1]", "double")).alias("lat"),
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    d = haversine_m(F.col("lon"), F.col("lat"), F.lit(lon), F.lit(lat), radius)
    return pts.select("doc_id", "lon", "lat", d.alias("d")).orderBy("d", "doc_id").limit(k)


def unique_key_audit(docs: DataFrame, key: str = "trip_id") -> DataFrame:
    """Key values held by more than one row (NULL keys ignored); reports, deletes nothing.

    NULL keys are dropped by counting only non-NULL keys (their group counts
    0), not by a row filter: a filter on a derived key would be pushed below
    the projection and evaluate the whole key expression twice.
    """
    return (
        docs.groupBy(key)
        .agg(F.count(F.col(key)).alias("n_docs"))
        .where(F.col("n_docs") > 1)
    )


def tagged_month_counts(docs: DataFrame) -> DataFrame:
    """Documents per partition tag (year, month); untagged documents are left out."""
    y, m = tag()
    return (
        docs.select(y.alias("tag_year"), m.alias("tag_month"))
        .where(F.col("tag_year").isNotNull() & F.col("tag_month").isNotNull())
        .groupBy("tag_year", "tag_month")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .orderBy("tag_year", "tag_month")
    )


def _tagged(year: int, month: int) -> Column:
    y, m = tag()
    return F.coalesce((y == F.lit(year)) & (m == F.lit(month)), F.lit(False))


def reconcile_counts(docs: DataFrame, year: int, month: int, start, end) -> DataFrame:
    """Why the count by partition tag differs from the count by pickup date, in one aggregate.

    ``tagged`` = ``date_in_range`` + ``excluded``, where ``excluded`` is
    ``date_out_of_range`` + ``non_date`` (``missing`` is part of ``non_date``).
    ``in_range_all`` counts every document dated in the range, tagged or not.
    """
    flags = docs.select(
        _tagged(year, month).alias("tagged"),
        pickup_type().alias("t_type"),
        in_range(pickup_instant(), start, end).alias("hit"),
    )
    tagged, hit = F.col("tagged"), F.col("hit")
    is_date = F.col("t_type") == "date"
    return flags.agg(
        F.count_if(tagged).alias("tagged"),
        F.count_if(tagged & hit).alias("date_in_range"),
        F.count_if(tagged & is_date & ~hit).alias("date_out_of_range"),
        F.count_if(tagged & (F.col("t_type") == "missing")).alias("missing"),
        F.count_if(tagged & ~is_date).alias("non_date"),
        F.count_if(tagged & ~hit).alias("excluded"),
        F.count_if(hit).alias("in_range_all"),
    )


def type_breakdown(docs: DataFrame, year: int, month: int, start, end) -> DataFrame:
    """For documents tagged (year, month): count per runtime type of ``pickup.time`` and in-range count."""
    return (
        docs.where(_tagged(year, month))
        .select(pickup_type().alias("t_type"), in_range(pickup_instant(), start, end).alias("hit"))
        .groupBy("t_type")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if("hit").alias("in_range"))
        .orderBy("t_type")
    )


def field_presence(docs: DataFrame, paths: list[str]) -> DataFrame:
    """Documents having each dotted path (explicit null counts), then documents per top-level key, from one parse."""
    entry = lambda kind, path: F.struct(F.lit(kind).alias("kind"), path.alias("path"))
    held = F.array_compact(F.array(*[F.when(field(f"$.{p}").isNotNull(), entry("path", F.lit(p))) for p in paths]))
    keys = F.map_keys(V.get_as(F.col("v"), "$", "map<string, variant>"))
    top = F.coalesce(F.transform(keys, lambda key: entry("top_level", key)), F.array().cast("array<struct<kind: string, path: string>>"))
    found = docs.select(F.inline(F.concat(held, top))).groupBy("kind", "path").agg(F.count(F.lit(1)).alias("n"))
    # A path that no document has still gets its row.
    asked = docs.sparkSession.createDataFrame([("path", p, 0) for p in paths], "kind string, path string, n bigint")
    return found.union(asked).groupBy("kind", "path").agg(F.sum("n").alias("n_present"))


def local_month_count(docs: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Dated pickups per calendar month in the local time of ``tz`` (daylight saving included)."""
    local = F.from_utc_timestamp(pickup_instant(), tz)
    return (
        docs.select(local.alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy(F.year("t").alias("local_year"), F.month("t").alias("local_month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("local_year", "local_month")
    )


def month_keys(docs: DataFrame, year: int, tz: str = "America/New_York") -> DataFrame:
    """Per month of ``year``: documents by tag, by UTC pickup month and by local pickup month, one scan."""
    y, m = tag()
    p = pickup_instant()
    local = F.from_utc_timestamp(p, tz)
    entries = F.array(
        F.when(y == F.lit(year), F.struct(F.lit("tag").alias("kind"), m.alias("month"))),
        F.when(F.year(p) == F.lit(year), F.struct(F.lit("utc").alias("kind"), F.month(p).alias("month"))),
        F.when(F.year(local) == F.lit(year), F.struct(F.lit("local").alias("kind"), F.month(local).alias("month"))),
    )
    return (
        docs.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy(F.col("e.month").alias("month"))
        .agg(
            F.count_if(F.col("e.kind") == "tag").alias("tagged_docs"),
            F.count_if(F.col("e.kind") == "utc").alias("utc_docs"),
            F.count_if(F.col("e.kind") == "local").alias("local_docs"),
        )
    )


def files_per_lookup(files: DataFrame) -> DataFrame:
    """How many data files a lookup of one pickup zone and UTC day may have to read, per zone and day with documents.

    ``files`` is a stored collection with ``pickup_location_id`` and
    ``pickup_time``, as read from its folder. A file counts unless its smallest
    and largest zone and time rule a match out. Files are listed per zone of
    their range, which a clustered layout keeps narrow, and joined by zone.
    """
    zone, day = F.col("pickup_location_id"), F.to_date("pickup_time")
    ranges = files.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(zone).alias("low"), F.max(zone).alias("high"), F.min(day).alias("first"), F.max(day).alias("last"))
    many = ranges.agg(F.count(F.lit(1)).alias("n_files"))
    reach = ranges.where("low is not null and first is not null").select(F.explode(F.sequence("low", "high")).alias("zone"), "first", "last")
    lookups = files.groupBy(zone.alias("zone"), day.alias("day")).agg(F.count(F.lit(1)).alias("n_docs")).where("zone is not null and day is not null")
    read = lookups.join(reach, "zone").where(F.col("day").between(F.col("first"), F.col("last")))
    return read.groupBy("zone", "day", "n_docs").agg(F.count(F.lit(1)).alias("files_read")).crossJoin(many).select(
        "zone", "day", "n_docs", "files_read", "n_files")


# ---------------------------------------------------------------- documents from raw trips


def nest_trips(trips: DataFrame) -> DataFrame:
    """One nested document per raw trip row.

    Times are epoch microseconds truncated down to whole milliseconds (no
    2000-2030 guard; outside years 1-9999 gives NULL). ``meta.partition`` holds
    the row's year and month strings; ``meta.time_bucket`` and ``trip_id`` are
    NULL until backfilled. An input column that is absent yields NULL.
    """
    def col(name: str, type_name: str) -> Column:
        return F.col(name) if name in trips.columns else F.lit(None).cast(type_name)

    has_partition = "year" in trips.columns and "month" in trips.columns
    partition = (
        F.struct(F.col("year").cast("string").alias("year"), F.col("month").cast("string").alias("month"))
        if has_partition
        else F.lit(None).cast("struct<year:string,month:string>")
    )
    return trips.select(
        F.struct(micros_to_millis_timestamp(col("tpep_pickup_datetime", "bigint")).alias("time"),
                 col("PULocationID", "int").cast("int").alias("location_id")).alias("pickup"),
        F.struct(micros_to_millis_timestamp(col("tpep_dropoff_datetime", "bigint")).alias("time"),
                 col("DOLocationID", "int").cast("int").alias("location_id")).alias("dropoff"),
        col("passenger_count", "int").cast("int").alias("passenger_count"),
        col("fare_amount", "double").cast("double").alias("fare_amount"),
        F.struct(partition.alias("partition"), F.lit(None).cast("timestamp").alias("time_bucket")).alias("meta"),
        F.lit(None).cast("string").alias("trip_id"),
    )


def backfill_nested(docs: DataFrame, start=None, end=None) -> DataFrame:
    """Backfill typed nested documents (``nest_trips`` output); NULL means not filled yet.

    Without bounds the window is the collection's own extent, from the month
    start of the earliest pickup to the latest plus one day, which holds every
    non-NULL pickup; no pass over the data is needed to find it.
    """
    p = F.col("pickup.time")
    qualifies = p.isNotNull() if start is None else in_range(p, start, end)
    key = trip_key(p, integer_text(F.col("pickup.location_id")), integer_text(F.col("dropoff.location_id")),
                   number_text(F.col("fare_amount")))
    return docs.select(
        "pickup",
        "dropoff",
        "passenger_count",
        "fare_amount",
        F.col("meta").withField(
            "time_bucket", F.coalesce(F.col("meta.time_bucket"), F.when(qualifies, hour_start(p)))
        ).alias("meta"),
        F.coalesce(F.col("trip_id"), F.when(qualifies, key)).alias("trip_id"),
    )


TRIP_TABLE_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in [
    ("doc_id", T.StringType()), ("pickup_time", T.TimestampType()), ("dropoff_time", T.TimestampType()), ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()), ("passenger_count", T.IntegerType()), ("fare_amount", T.DoubleType()), ("lon", T.DoubleType()),
    ("lat", T.DoubleType()), ("time_bucket", T.TimestampType()), ("trip_id", T.StringType()), ("year", T.StringType()), ("month", T.StringType())]])


def trip_rows(backfilled: DataFrame) -> DataFrame:
    """One typed row per document of ``backfill`` output; fields that don't fit their column are NULL.

    ``year`` and ``month`` are the document's tag as text with a two-digit month.
    """
    def whole(path: str) -> Column:
        value = V.number(field(path))
        return F.when((value == F.floor(value)) & value.between(-(1 << 31), (1 << 31) - 1), value.cast("int"))

    lon, lat = (V.number(field(f"$.pickup.loc.coordinates[{i}]")) for i in (0, 1))
    year, month = tag()
    return backfilled.select(
        F.col("doc_id").cast("string").alias("doc_id"), time_to_utc(field("$.pickup.time")).alias("pickup_time"),
        time_to_utc(field("$.dropoff.time")).alias("dropoff_time"), whole("$.pickup.location_id").alias("PULocationID"),
        whole("$.dropoff.location_id").alias("DOLocationID"), whole("$.passenger_count").alias("passenger_count"),
        V.number(field("$.fare_amount")).alias("fare_amount"), F.when(lat.isNotNull(), lon).alias("lon"), F.when(lon.isNotNull(), lat).alias("lat"),
        "time_bucket", "trip_id", F.when(month.isNotNull(), year.cast("string")).alias("year"),
        F.when(year.isNotNull(), F.lpad(month.cast("string"), 2, "0")).alias("month"))
