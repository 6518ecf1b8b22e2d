"""Telemetry ingest: readings out of raw documents, quarantine, latest values.

``parse_telemetry`` parses each document exactly once and keeps a flag for
well-formed documents; everything else here is a projection or aggregate of
its output, so Spark prunes the JSON fields a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatts.functions import telemetry as tj

READING_COLUMNS = ["production_time", "production_watts", "consumption_time", "consumption_watts"]


def parse_telemetry(raw: DataFrame) -> DataFrame:
    """Every raw row with ``well_formed`` and its four reading fields.

    Repeated rows each give a row; nothing is deduplicated.  The reading
    fields are NULL for malformed documents.

    Each document is parsed exactly once.  The texts of the fields are produced by a
    generator (``inline`` of a one-element array): the optimizer pushes
    filters through projections by copying the projected expression into
    the filter, which would parse a document once per predicate, but it
    never pushes a filter on generated columns below the generator.
    """
    doc = F.col("_doc")
    paths = (tj.PRODUCTION_TIME_PATH, tj.PRODUCTION_WATTS_PATH, tj.CONSUMPTION_TIME_PATH, tj.CONSUMPTION_WATTS_PATH)
    texts = F.struct(
        tj.is_object_document("blob", doc).alias("well_formed"),
        *(tj.leaf_text("blob", doc, path).alias(f"_{name}") for name, path in zip(READING_COLUMNS, paths, strict=True)),
    )
    parsed = raw.withColumn("_doc", tj.parse_document("blob")).select(*raw.columns, F.inline(F.array(texts)))
    value = lambda name: (tj.epoch_value if name.endswith("_time") else tj.number_value)(F.col(f"_{name}"))
    return parsed.select(*raw.columns, "well_formed", *(F.when(F.col("well_formed"), value(c)).alias(c) for c in READING_COLUMNS))


def with_rejected_text_only(parsed: DataFrame) -> DataFrame:
    """Parsed rows with the text of malformed documents only, for storing them without a copy of every document."""
    return parsed.withColumn("blob", F.when(~F.col("well_formed"), F.col("blob")))


def telemetry_readings(raw: DataFrame) -> DataFrame:
    """Parsed readings of well-formed documents, one row per raw row."""
    parsed = parse_telemetry(raw)
    return parsed.where("well_formed").select("site_id", "received_at", *READING_COLUMNS)


def malformed_blobs(raw: DataFrame) -> DataFrame:
    """The quarantine: raw rows whose text is not one well-formed JSON object, unchanged."""
    return parse_telemetry(raw).where(~F.col("well_formed")).select("site_id", "received_at", "blob")


def production(raw: DataFrame) -> DataFrame:
    """Production readings (element 1 of ``production``): site, time and watts."""
    return telemetry_readings(raw).select(
        "site_id", "received_at", F.col("production_time").alias("when_recorded"), F.col("production_watts").alias("watts")
    )


def consumption(raw: DataFrame) -> DataFrame:
    """Consumption readings (element 0 of ``consumption``): site, time and watts."""
    return telemetry_readings(raw).select(
        "site_id", "received_at", F.col("consumption_time").alias("when_recorded"), F.col("consumption_watts").alias("watts")
    )


def _newest(time_col: Column, watts_col: Column) -> Column:
    """Aggregate picking the newest reading, ties by higher watts, NULL watts lowest.

    ``max`` over a struct compares field by field with NULL below any value,
    and it combines partially on each executor before the shuffle, so a site
    that sends a large share of the rows costs no more than any other.
    """
    return F.max(F.when(time_col.isNotNull(), F.struct(time_col.alias("t"), watts_col.alias("w"))))


def latest_reading(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the newest reading with a time: ``when_recorded`` and ``watts``.

    Readings without a time are ignored; an empty input gives no rows.
    """
    keys = keys or ["site_id"]
    best = readings.groupBy(*keys).agg(_newest(F.col("when_recorded"), F.col("watts")).alias("_best"))
    return best.where(F.col("_best").isNotNull()).select(
        *keys, F.col("_best.t").alias("when_recorded"), F.col("_best.w").alias("watts")
    )


def latest_production(raw: DataFrame) -> DataFrame:
    return latest_reading(production(raw))


def latest_consumption(raw: DataFrame) -> DataFrame:
    return latest_reading(consumption(raw))


def latest_readings_both(raw: DataFrame) -> DataFrame:
    """Newest production and consumption per site from a single parse and aggregate."""
    readings = telemetry_readings(raw)
    agg = readings.groupBy("site_id").agg(
        _newest(F.col("production_time"), F.col("production_watts")).alias("_p"),
        _newest(F.col("consumption_time"), F.col("consumption_watts")).alias("_c"),
    )
    return agg.select(
        "site_id",
        F.col("_p.t").alias("production_time"),
        F.col("_p.w").alias("production_watts"),
        F.col("_c.t").alias("consumption_time"),
        F.col("_c.w").alias("consumption_watts"),
    )


def ingest_counts(raw: DataFrame) -> DataFrame:
    """Per site: raw rows, parsed, quarantined, and parsed rows lacking either reading."""
    parsed = parse_telemetry(raw)
    ok = F.col("well_formed")
    no_prod = ok & (F.col("production_time").isNull() | F.col("production_watts").isNull())
    no_cons = ok & (F.col("consumption_time").isNull() | F.col("consumption_watts").isNull())
    return parsed.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(ok, 1)).alias("n_parsed"),
        F.count(F.when(~ok, 1)).alias("n_quarantined"),
        F.count(F.when(no_prod, 1)).alias("n_no_production"),
        F.count(F.when(no_cons, 1)).alias("n_no_consumption"),
    )
