"""Sensor events: decoding broker messages, quality rules, deduplication and curation.

Every function here is a plain DataFrame transform, so it runs the same on a
batch DataFrame and on a streaming one (deduplication has a separate
streaming form in :mod:`lantern.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.functions.variant import get, get_as, parse
from lantern.operators.rules import Rule

# The fixed seven-field JSON payload of a sensor message.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("vibration_g", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("line", T.StringType()),
])
# Times are read as text first, as only some of the formats that Spark reads are allowed.
_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType([T.StructField(f.name, T.StringType() if f.name == "ts" else f.dataType) for f in PAYLOAD_SCHEMA.fields]
                             + [T.StructField(_CORRUPT, T.StringType())])

# Broker record layout (as a Kafka source delivers it).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Status values a valid event may carry; compared exactly (case and spaces matter).
ALLOWED_STATUS = ["OK", "WARN", "FAIL"]
TEMP_LO, TEMP_HI = -50.0, 150.0

EVENT_COLUMNS = ["device_id", "event_ts", "temperature_c", "vibration_g", "status", "site", "line",
                 "raw_json", "ingest_ts"]
CURATED_SCHEMA = ("device_id string, event_ts timestamp, temperature_c double, vibration_g double, status string, site string, "
                  "line string, raw_json string, ingest_ts timestamp, event_date date")
DECODED_COLUMNS = ["partition", "offset", "is_corrupt"] + EVENT_COLUMNS
# Broker record columns carried through decoding; epoch_id is the micro-batch a replayed record arrives in.
_PASSED = ("partition", "offset", "epoch_id")


# The payload's fields with values of their types, no other fields and no escapes; commas are left to the parser.
_ORDINARY = (r'^\s*+\{(?:[\s,]*+"(?:(?:device_id|ts|status|site|line)"\s*+:\s*+(?:"[^"\\]*+"|null)'
             r'|(?:temperature_c|vibration_g)"\s*+:\s*+(?:-?\d[\d.eE+-]*+|null|"NaN")))*+\s*+\}\s*+$')
# A date and a time of day, with or without a zone.
_ZONE = r"[+-]\d{2}(:?\d{2})?$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?$"


def _sound(raw_json: Column) -> Column:
    """Whether a message is one JSON object whose fields have their types, the time's format aside."""
    # With a marker after it in an array, a second value, a comment or other text behind the object shows.
    message = parse(F.concat(F.lit("["), raw_json, F.lit('\n,"end"]')))
    sound = (get_as(message, "$[1]", "string") == "end") & get(message, "$[2]").isNull() & F.schema_of_variant(get(message, "$[0]")).startswith("OBJECT")
    for field in PAYLOAD_SCHEMA.fields:
        value = get(message, f"$[0].{field.name}")
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        if field.dataType == T.DoubleType():
            sound &= kind.rlike("^(VOID|[A-Z]*INT|DECIMAL.*|FLOAT|DOUBLE)$") | ((kind == "STRING") & (get_as(value, "$", "string") == "NaN"))
        else:
            sound &= kind.isin("VOID", "STRING")
    return F.coalesce(sound, F.lit(False))


def decode_events(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Decode each message's JSON payload into typed fields, keeping ``raw_json`` and ``ingest_ts``.

    A message is corrupt when its value is NULL, empty or blank, or (when
    ``strict``) when it is not one JSON object, contains a comment, or holds a
    field of another type: texts are JSON strings, times ISO-8601 strings,
    readings numbers or the text ``"NaN"``. Zone-less times read as UTC and
    offsets are converted. A corrupt message has every payload field NULL.
    ``ts`` is renamed ``event_ts``.
    """
    raw_json = F.col("value").cast("string")
    parsed = F.from_json(raw_json, _PARSE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # The parse sits in a one-row generator, so filters on decoded fields are not pushed beneath it
    # and no message is parsed twice. Only messages of unusual form are looked at more closely.
    staged = raw.select(F.inline(F.array(F.struct(
        *[F.col(c) for c in _PASSED if c in raw.columns],
        raw_json.alias("raw_json"),
        F.col("timestamp").alias("ingest_ts"),
        parsed.alias("_p"),
        F.when(raw_json.rlike(_ORDINARY), True).otherwise(_sound(raw_json)).alias("_sound"),
    ))))
    text = F.col("_p.ts")
    stamp = F.when(text.rlike(_ISO_TIME), F.when(text.endswith("Z") | text.rlike(_ZONE), text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))
    staged = staged.withColumn("_ts", stamp)
    blank = F.col("raw_json").isNull() | F.col("raw_json").rlike(r"^\s*$")
    unreadable = F.col(f"_p.{_CORRUPT}").isNotNull() | (text.isNotNull() & F.col("_ts").isNull())
    fields = [F.when(~F.col("is_corrupt"), F.col("_ts" if f.name == "ts" else f"_p.{f.name}")).alias("event_ts" if f.name == "ts" else f.name)
              for f in PAYLOAD_SCHEMA.fields]
    keys = [c for c in ("partition", "offset") if c in raw.columns]
    extra = [c for c in ("epoch_id",) if c in raw.columns]
    return staged.withColumn("is_corrupt", unreadable | ~F.col("_sound") if strict else blank).select(
        *keys, "is_corrupt", *fields, "raw_json", "ingest_ts", *extra)


def sensor_rules() -> list[Rule]:
    """Quarantine rules in report order; NULL passes every rule but ``missing_key``."""
    temp = F.col("temperature_c")
    status = F.col("status")
    return [
        Rule("corrupt_json", "validity", F.col("is_corrupt")),
        Rule("missing_key", "completeness", F.col("device_id").isNull() | F.col("event_ts").isNull()),
        Rule("invalid_temp", "validity", (temp < F.lit(TEMP_LO)) | (temp > F.lit(TEMP_HI))),
        Rule("invalid_vibe", "validity", F.col("vibration_g") < 0),
        Rule("invalid_status", "validity", status.isNotNull() & ~status.isin(ALLOWED_STATUS)),
    ]


def corrupt_json(events: DataFrame) -> DataFrame:
    """Messages whose payload could not be decoded."""
    return events.where("is_corrupt")


def missing_key(events: DataFrame) -> DataFrame:
    """Events with a NULL ``device_id`` or ``event_ts``."""
    return events.where(F.col("device_id").isNull() | F.col("event_ts").isNull())


def invalid_temperature(events: DataFrame, lo: float = TEMP_LO, hi: float = TEMP_HI) -> DataFrame:
    """Temperatures strictly outside ``[lo, hi]`` (NaN is above); NULL is not selected."""
    t = F.col("temperature_c")
    return events.where((t < lo) | (t > hi))


def invalid_vibration(events: DataFrame) -> DataFrame:
    """Negative vibration; NULL is valid."""
    return events.where(F.col("vibration_g") < 0)


def invalid_status(events: DataFrame, allowed: list[str] = ALLOWED_STATUS) -> DataFrame:
    """Status not exactly one of ``allowed``; NULL is valid."""
    s = F.col("status")
    return events.where(s.isNotNull() & ~s.isin(allowed))


def late_events(events: DataFrame, minutes: int = 10, now: Column | None = None) -> DataFrame:
    """Events whose clock time is more than ``minutes`` after their event time, in whole seconds.

    The clock is the message's broker time unless ``now`` is given. Fast
    device clocks give negative lags and never match.
    """
    clock = F.col("ingest_ts") if now is None else now
    lag = (F.unix_timestamp(clock) - F.unix_timestamp(F.col("event_ts"))).cast("long")
    return events.where(F.col("event_ts").isNotNull()).withColumn("lag_seconds", lag) \
        .where(F.col("lag_seconds") / 60 > minutes)


LAG_BANDS = [(10, 30), (30, 60), (60, 180), (180, None)]


def late_lag_bands(events: DataFrame, bands: list[tuple[int, int | None]] = LAG_BANDS) -> DataFrame:
    """Late messages per device and lag band in minutes ``(lo, hi]``, to size the watermark.

    Lags are whole seconds of broker time after event time; a message belongs
    to the band holding ``lag_seconds / 60``. Only lags above the first band's
    start count.
    """
    lag_min = F.col("lag_seconds") / 60
    band = None
    for lo, hi in bands:
        cond = (lag_min > lo) if hi is None else ((lag_min > lo) & (lag_min <= hi))
        label = f"{lo}+" if hi is None else f"{lo}-{hi}"
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    late = late_events(events, bands[0][0])
    return (
        late.select("device_id", band.alias("lag_band"))
        .groupBy("device_id", "lag_band")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .orderBy(F.col("device_id").asc_nulls_first(), "lag_band")
    )


def event_time_fallback(events: DataFrame) -> DataFrame:
    """Use the broker time where the event time is NULL (apply before watermarking and dedup)."""
    return events.withColumn("event_ts", F.coalesce(F.col("event_ts"), F.col("ingest_ts")))


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep the first message per ``(device_id, event_ts)``: earliest by ingest time, partition, offset.

    Rows without an event time are dropped first; NULL device ids group
    together. No rule is applied, so an invalid first copy hides a later valid
    one. ``min_by`` over a struct runs as a sort-based aggregate with a
    map-side combine, so repeated copies shrink before the shuffle by key.
    """
    order = F.struct("ingest_ts", "partition", "offset")
    payload = F.struct(*[c for c in EVENT_COLUMNS if c not in ("device_id", "event_ts")], "partition", "offset")
    # Rows without an event time form groups whose count of event times is 0; dropping them after
    # the aggregate keeps the decode from being evaluated a second time in a pushed-down filter.
    return (
        events.groupBy("device_id", "event_ts")
        .agg(F.min_by(payload, order).alias("_first"), F.count("event_ts").alias("_timed"))
        .where(F.col("_timed") > 0)
        .select("device_id", "event_ts", "_first.*")
    )


def is_clean(keep_null_temperature: bool = False) -> Column:
    """The curated-event predicate; a NaN temperature fails it, a NULL one too unless kept."""
    t = F.col("temperature_c")
    v = F.col("vibration_g")
    s = F.col("status")
    in_range = F.coalesce(t.between(F.lit(TEMP_LO), F.lit(TEMP_HI)), F.lit(False))
    if keep_null_temperature:
        in_range = in_range | t.isNull()
    return (
        F.col("device_id").isNotNull()
        & in_range
        & (v.isNull() | (v >= 0))
        & (s.isNull() | s.isin(ALLOWED_STATUS))
    )


def clean_events(deduped: DataFrame, extra: tuple[str, ...] = (), keep_null_temperature: bool = False) -> DataFrame:
    """Deduplicated events that pass every rule, with ``event_date`` (UTC date of the event).

    A NULL temperature fails the range rule, so such events reach neither the
    curated nor the quarantine output; ``keep_null_temperature`` curates them.
    """
    kept = [c for c in extra if c in deduped.columns]
    return deduped.where(is_clean(keep_null_temperature)).select(*EVENT_COLUMNS, F.to_date("event_ts").alias("event_date"), *kept)


def first_valid_events(events: DataFrame) -> DataFrame:
    """Per ``(device_id, event_ts)`` the earliest message that passes every rule, with ``event_date``.

    ``recovered`` tells the keys whose first message was invalid, which
    deduplication before validation loses; the others are the curated events.
    """
    order = F.struct("ingest_ts", "partition", "offset")
    payload = F.struct(*[c for c in EVENT_COLUMNS if c not in ("device_id", "event_ts")])
    return (
        events.groupBy("device_id", "event_ts")
        .agg(F.min_by(F.when(is_clean(), payload), F.when(is_clean(), order)).alias("_valid"),
             (~F.min_by(is_clean(), order)).alias("recovered"), F.count("event_ts").alias("_timed"))
        .where((F.col("_timed") > 0) & F.col("_valid").isNotNull())
        .select("device_id", "event_ts", "_valid.*", F.to_date("event_ts").alias("event_date"), "recovered")
    )


def health_windows(curated: DataFrame, length: str = "1 hour") -> DataFrame:
    """Per device and clock window: events, temperature range, strongest vibration, warnings and failures."""
    window = F.window("event_ts", length)
    return curated.groupBy("device_id", window.alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("temperature_c").alias("avg_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"), F.max("temperature_c").alias("max_temperature_c"),
        F.max("vibration_g").alias("max_vibration_g"), F.count_if(F.col("status") == "WARN").alias("n_warn"),
        F.count_if(F.col("status") == "FAIL").alias("n_fail"),
    ).select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_events", "avg_temperature_c",
             "min_temperature_c", "max_temperature_c", "max_vibration_g", "n_warn", "n_fail")


def fault_episodes(curated: DataFrame, slice_by: str = "hour") -> DataFrame:
    """Unbroken runs of warnings or of failures per device, and when the status changed after each.

    Events without a status are passed over. Runs are found within slices of a
    device's time, so that a busy device is spread over many tasks; only the
    first and last run of each slice, two small rows, are then joined along the
    device's whole time.
    """
    events = curated.where(F.col("status").isNotNull()).select(
        "device_id", "status", "event_ts", F.date_trunc(slice_by, "event_ts").alias("slice"))
    within = Window.partitionBy("device_id", "slice").orderBy("event_ts")
    change = F.coalesce((F.lag("status").over(within) != F.col("status")).cast("int"), F.lit(0))
    runs = events.withColumn("change", change).withColumn("run", F.sum("change").over(within)) \
        .groupBy("device_id", "slice", "run", "status") \
        .agg(F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"), F.count("*").alias("n_events")) \
        .withColumn("changed_ts", F.lead("start_ts").over(Window.partitionBy("device_id", "slice").orderBy("run")))
    inner = (F.col("run") > 0) & F.col("changed_ts").isNotNull()

    along = Window.partitionBy("device_id").orderBy("start_ts")
    goes_on = (F.lag("status").over(along) == F.col("status")) & (F.lag("slice").over(along) != F.col("slice"))
    joined = runs.where(~inner).withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("episode", F.sum("new").over(along)) \
        .groupBy("device_id", "episode", "status") \
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_events").alias("n_events"),
             F.max("changed_ts").alias("changed_ts")) \
        .withColumn("changed_ts", F.coalesce("changed_ts", F.lead("start_ts").over(along)))
    columns = ["device_id", "status", "start_ts", "end_ts", "n_events", "changed_ts"]
    return runs.where(inner).select(columns).union(joined.select(columns)).where(F.col("status").isin("WARN", "FAIL"))


def quarantine_rows(events: DataFrame, now: Column | None = None) -> DataFrame:
    """Every message once per failed rule, with ``reason`` and the processing ``date``."""
    clock = F.current_timestamp() if now is None else now
    reasons = F.filter(F.array(*[F.when(r.violation, F.lit(r.name)) for r in sensor_rules()]),
                       lambda x: x.isNotNull())
    keys = [c for c in ("partition", "offset") if c in events.columns]
    return events.select(
        F.explode(reasons).alias("reason"), *keys, F.to_date(clock).alias("date"), *EVENT_COLUMNS
    )


SUMMARY_COUNTS = ["rows", "bad_json", "missing_key", "out_of_range_temp", "bad_vibration", "bad_status"]


def batch_quality_summary(batch: DataFrame, epoch_id: int, now: Column | None = None) -> DataFrame:
    """One row for a micro-batch, before deduplication: row count and the five rule counts.

    ``bad_json`` is 0 for input without a corrupt flag. ``ts`` is the
    processing time and ``date`` its UTC date.
    """
    clock = F.current_timestamp() if now is None else now
    rules = sensor_rules()
    counts = [F.count(F.lit(1)).alias("rows")]
    for r, name in zip(rules, SUMMARY_COUNTS[1:]):
        if r.name == "corrupt_json" and "is_corrupt" not in batch.columns:
            counts.append(F.lit(0).cast("long").alias(name))
        else:
            counts.append(F.count_if(r.violation).alias(name))
    return batch.agg(*counts).select(
        F.lit(epoch_id).cast("int").alias("epoch_id"), *SUMMARY_COUNTS, clock.alias("ts"), F.to_date(clock).alias("date")
    )
