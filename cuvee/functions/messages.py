"""JSON codecs for topic records: decoding readings with reject reasons, and encoding records."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions.numbers import measurement_number
from cuvee.schema import MEASUREMENTS
from cuvee.session import prepare_for_decoding

REASONS = ["empty", "not_object", "missing_field", "bad_number", "bad_is_red"]

ISO_MILLIS = "%Y-%m-%dT%H:%M:%S"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_text(c: Column | str) -> Column:
    """UTF-8 text of a binary column; null stays null and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"


def decode_readings(df: DataFrame, value: str = "value", measurements: list[str] | None = None) -> DataFrame:
    """Decode each record's value bytes into reading columns.

    Adds ``accepted``, ``reason`` (null when accepted), one double per measurement, ``is_red`` and
    ``processingTime``; numbers and ``is_red`` are null unless the message is accepted. A message is
    accepted when its value is one JSON object whose measurement fields (case-sensitive) each hold a
    number, as a string or a bare number, and whose ``is_red`` is a bare JSON number.

    Two streaming JSON passes read each value. The first takes every field as text: a string gives its
    content, a bare number its decimal rendering, and a syntax error marks the record corrupt, so it is
    not an object. The second reads only ``is_red`` as a number, which a quoted value fails. Spark's parser
    ignores what follows the first value, so each pass wraps the text in brackets of its own kind, where
    anything after the object is an error. Bare numbers that are rendered with an exponent (below 1e-3,
    from 1e7) are read once more as numbers, which text with an exponent fails. Values that are not
    valid UTF-8 are not objects. The same code runs on batch and streaming frames.
    """
    prepare_for_decoding(df.sparkSession)
    measurements = measurements or MEASUREMENTS
    text_schema = T.StructType([T.StructField("v", T.StructType(
        [T.StructField(m, T.StringType()) for m in [*measurements, "processingTime"]])),
        T.StructField("_corrupt", T.StringType())])
    typed_schema = T.ArrayType(T.StructType([T.StructField("is_red", T.DoubleType())]))
    number_schema = T.StructType([T.StructField(m, T.DoubleType()) for m in measurements])
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    raw = F.col(value)
    text = raw.cast("string")
    out = df.withColumn("_dec_text", F.when(F.is_valid_utf8(text), text))
    out = out.withColumns({
        "_dec_o": F.from_json(F.concat(F.lit('{"v":'), "_dec_text", F.lit("}")), text_schema,
                              strict | {"columnNameOfCorruptRecord": "_corrupt"}),
        "_dec_d": F.get(F.from_json(F.concat(F.lit("["), "_dec_text", F.lit("]")), typed_schema, strict), F.lit(0)),
    }).withColumn("_dec_s", F.col("_dec_o.v"))
    exponents = {m: F.col(f"_dec_s.`{m}`").rlike(r"^-?[0-9.]+E-?[0-9]+$") for m in measurements}
    out = out.withColumn("_dec_e", F.when(reduce(lambda a, b: a | b, [F.coalesce(e, F.lit(False)) for e in exponents.values()]),
                                          F.from_json("_dec_text", number_schema, strict)))
    out = out.withColumns({f"_dec_n{i}": F.when(exponents[m], F.col(f"_dec_e.`{m}`")).otherwise(
        measurement_number(F.col(f"_dec_s.`{m}`"))) for i, m in enumerate(measurements)})
    is_object = (F.col("_dec_s").isNotNull() & F.col("_dec_o._corrupt").isNull()
                 & F.col("_dec_text").rlike(r"^[ \t\r\n]*\{"))
    any_missing = F.greatest(*[F.col(f"_dec_s.`{m}`").isNull() for m in measurements])
    any_bad = reduce(lambda a, b: a + b, [F.col(f"_dec_n{i}") for i in range(len(measurements))]).isNull()
    reason = (F.when(raw.isNull() | (F.octet_length(raw) == 0), F.lit("empty"))
              .when(~is_object, F.lit("not_object"))
              .when(any_missing, F.lit("missing_field"))
              .when(any_bad, F.lit("bad_number"))
              .when(F.col("_dec_d.is_red").isNull(), F.lit("bad_is_red")))
    out = out.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    # Decode counts per query (and per micro-batch on a stream). The observation also keeps filters on
    # ``accepted`` above this point, so the optimizer never copies the whole decoder into a filter.
    out = out.observe(f"decode_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("messages"),
                      F.count_if(F.col("accepted")).alias("accepted"))
    ok = F.col("accepted")
    pt = F.col("_dec_s.processingTime")
    decoded = {m: F.when(ok, F.col(f"_dec_n{i}")) for i, m in enumerate(measurements)}
    decoded["is_red"] = F.when(ok, F.col("_dec_d.is_red"))
    decoded["processingTime"] = F.when(ok & pt.rlike(ISO_PREFIX), pt.try_cast("timestamp"))
    out = out.withColumns(decoded)
    return out.drop(*[c for c in out.columns if c.startswith("_dec_")])


def format_instant(at: dt.datetime) -> str:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; naive datetimes are taken as UTC."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return at.strftime(ISO_MILLIS) + f".{at.microsecond // 1000:03d}Z"


def encode_record(key: Column, fields: list[Column]) -> list[Column]:
    """``key`` and ``value`` columns of a topic record.

    The value is compact JSON of ``fields`` in order; null fields are omitted, strings escape only
    quote, backslash and control characters.
    """
    return [key.cast("binary").alias("key"),
            F.encode(F.to_json(F.struct(*fields)), "UTF-8").alias("value")]
