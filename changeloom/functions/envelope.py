"""Decoding of change envelopes into typed before/after images.

An envelope is a JSON object ``{"before": image|null, "after": image|null,
"op": ..., "ts_ms": number, "source": {...}}``. Images are parsed with every
leaf as text and then cast to the spec's types with ``try_cast``: a typed parse
would turn a quoted number into NULL, while text-then-cast keeps it.

Each record gets a ``reason`` that is NULL for a valid change, or the first
failing check, in this order:

* ``malformed``  the value is not a JSON object (empty text included)
* ``no_ts``      the envelope ``ts_ms`` is missing, null or not numeric
* ``no_image``   both images are null or absent
* ``no_key``     a non-null image lacks a key column
* ``bad_value``  an image field fails its cast
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.spec import TableSpec

CORRUPT = "_corrupt"


#: Where a change comes from: its place in the source's log and its transaction, as text.
ORIGIN = T.StructType([
    T.StructField("source", T.StructType([T.StructField("lsn", T.StringType()), T.StructField("txId", T.StringType())])),
    T.StructField("transaction", T.StructType([T.StructField("id", T.StringType()),
                                               T.StructField("total_order", T.StringType())])),
])


def envelope_schema(spec: TableSpec, image_as_text: bool = False, extra: T.StructType = T.StructType()) -> T.StructType:
    image = T.StringType() if image_as_text else spec.image_text_schema()
    return T.StructType([
        *extra.fields,
        T.StructField("before", image),
        T.StructField("after", image),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.DoubleType()),
    ])


STRICT = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_enclosed(value: Column, schema: T.StructType) -> Column:
    """Parse ``value`` as the only element of an array inside another object.

    The parser ignores what follows an object, so text after it would go
    unnoticed; inside an array it is an error or a second element.
    """
    enclosing = T.StructType([T.StructField("one", T.ArrayType(schema)), T.StructField("closed", T.BooleanType()),
                              T.StructField(CORRUPT, T.StringType())])
    return F.from_json(F.concat(F.lit('{"one":['), value, F.lit('],"closed":true}')), enclosing, STRICT)


def holds_one_object(enclosed: Column) -> Column:
    """Whether the value given to ``parse_enclosed`` is one JSON object and nothing else."""
    only = F.get(enclosed["one"], F.lit(0))
    return F.coalesce(enclosed["closed"] & (F.size(enclosed["one"]) == 1) & only.isNotNull(), F.lit(False))


def parse_json_object(value: Column, schema: T.StructType) -> tuple[Column, Column]:
    """``value`` parsed with ``schema``, and whether it is a JSON object.

    A field that does not fit its type is NULL and leaves the value an object.
    """
    enclosed = parse_enclosed(value, schema)
    is_object = holds_one_object(enclosed)
    return F.when(is_object, F.get(enclosed["one"], F.lit(0))), is_object


def parsed_once(df: DataFrame, parsed: Column, name: str, keep: list[str]) -> DataFrame:
    """``keep`` plus ``parsed`` as column ``name``, computed exactly once per row.

    The value comes out of a one-element ``inline``: a filter on it cannot be
    pushed below the generator, so the optimizer never copies the parse into
    a pushed-down predicate (which would parse every record again).
    """
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))


def rounded_ms(ts: Column) -> Column:
    """A JSON number of milliseconds (possibly in exponent form) rounded to BIGINT."""
    return F.round(ts).try_cast("bigint")


def exact_decimal(text: Column) -> Column:
    """A JSON number as DECIMAL(38, 9); NULL if it is none or has digits beyond that."""
    text = F.when(~text.rlike("[eE]-0*[1-9]\\d{3}"), text)  # the cast fails, rather than gives NULL, on such exponents
    value, finer = text.try_cast("decimal(38,9)"), text.try_cast("decimal(38,20)")
    lost = F.when(text.rlike("[eE]"), F.coalesce(value != finer, F.lit(False))) \
        .otherwise(text.rlike("\\.\\d{9}\\d*[1-9]"))
    return F.when(~lost, value)


def typed(text: Column, dtype: T.DataType) -> Column:
    """The text of a JSON value as ``dtype``, NULL if it does not fit.

    A whole number may be written with a fraction of zeros or an exponent
    (``5.0``, ``1e3``); one with another fraction is no whole number.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.IntegralType):
        whole = lambda number: F.when(number == F.floor(number), number.try_cast(dtype))
        return F.coalesce(text.try_cast(dtype), F.when(text.isNotNull(), _once(text, lambda t: _once(exact_decimal(t), whole))))
    return text.try_cast(dtype)


def typed_envelope_schema(spec: TableSpec, extra: T.StructType = T.StructType()) -> T.StructType:
    return T.StructType([
        *extra.fields,
        T.StructField("before", spec.row_schema()),
        T.StructField("after", spec.row_schema()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.DoubleType()),
    ])


def decode_changes(records: DataFrame, spec: TableSpec, keep: tuple[str, ...] = (),
                   extra: T.StructType = T.StructType()) -> DataFrame:
    """Decode raw records into one row per record with typed images and a reason.

    Output columns: ``kafka_partition, seq, ts_ms, op, wire_op, reason``, the
    spec's ``before_<col>`` and ``after_<col>`` columns, ``keep``, and the
    envelope's fields named in ``extra`` (leaves as text, such as ``ORIGIN``).

    Two parses, the second only where needed: a typed parse handles the
    common, clean record cheaply; a record whose typed parse reports a problem
    (a quoted number, a value of the wrong type, malformed text) is parsed
    again with every leaf as text, cast with ``try_cast`` and checked.
    """
    fast = parse_enclosed(F.col("msg_value"), typed_envelope_schema(spec, extra))
    cols = ["kafka_partition", "kafka_offset", "msg_value"] + [k for k in keep if k != "msg_value"]
    staged = parsed_once(records, fast, "_p", cols)
    fits = holds_one_object(F.col("_p")) & F.col("_p")[CORRUPT].isNull()
    # One result of either parse, chosen here: choosing again for each output column makes the generated
    # code of the last step longer than the JVM compiles.
    checked = F.when(fits, _checked_fields(F.get(F.col("_p")["one"], F.lit(0)), spec, extra)) \
        .otherwise(_decode_text(F.col("msg_value"), spec, extra))
    c = F.col("_c")
    ts = rounded_ms(c["ts_ms"])
    reason = (F.when(~c["is_object"], F.lit("malformed"))
              .when(ts.isNull(), F.lit("no_ts"))
              .when(c["before"].isNull() & c["after"].isNull(), F.lit("no_image"))
              .when(c["no_key"], F.lit("no_key"))
              .when(c["bad_value"], F.lit("bad_value")))
    op = F.when(c["before"].isNull(), F.lit("c")).when(c["after"].isNull(), F.lit("d")).otherwise(F.lit("u"))
    return parsed_once(staged, checked, "_c", cols).select(
        "kafka_partition", F.col("kafka_offset").alias("seq"), ts.alias("ts_ms"), op.alias("op"),
        c["op"].alias("wire_op"), reason.alias("reason"),
        *[c[side][n].alias(f"{side}_{n}") for side in ("before", "after") for n in spec.names], *keep,
        *[c[n].alias(n) for n in extra.names])


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def _lacks_key(image: Column, spec: TableSpec) -> Column:
    return image.isNotNull() & _any([image[k].isNull() for k in spec.keys])


def _checked_fields(change: Column, spec: TableSpec, extra: T.StructType) -> Column:
    """The fields of a change whose typed parse found nothing wrong, shaped like those of ``_decode_text``."""
    return F.struct(
        F.lit(True).alias("is_object"), change["op"].alias("op"), change["ts_ms"].alias("ts_ms"),
        change["before"].alias("before"), change["after"].alias("after"),
        (_lacks_key(change["before"], spec) | _lacks_key(change["after"], spec)).alias("no_key"),
        F.lit(False).alias("bad_value"), *[change[n].alias(n) for n in extra.names])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    Spark interprets functions of array elements, so what ``use`` builds also
    adds nothing to the generated code of the common case around it.
    """
    return F.transform(F.array(value), use)[0]


def _decode_text(value: Column, spec: TableSpec, extra: T.StructType) -> Column:
    """One record parsed as text and cast: the typed envelope's fields and what is wrong with it."""
    def image(text: Column) -> Column:
        return F.when(text.isNotNull(), F.struct(*[typed(text[c], t).alias(c) for c, t in spec.columns]))

    def cast_fails(text: Column, cast: Column) -> Column:
        return text.isNotNull() & _any([text[c].isNotNull() & cast[c].isNull() for c in spec.names])

    def check(change: Column) -> Column:
        text = change["text"]
        return F.struct(
            change["is_object"].alias("is_object"), text["op"].alias("op"), text["ts_ms"].alias("ts_ms"),
            change["before"].alias("before"), change["after"].alias("after"),
            (_lacks_key(text["before"], spec) | _lacks_key(text["after"], spec)).alias("no_key"),
            (cast_fails(text["before"], change["before"]) | cast_fails(text["after"], change["after"])).alias("bad_value"),
            *[text[n].alias(n) for n in extra.names])

    def cast(enclosed: Column) -> Column:
        text = F.get(enclosed["one"], F.lit(0))
        return _once(F.struct(holds_one_object(enclosed).alias("is_object"), text.alias("text"),
                              image(text["before"]).alias("before"), image(text["after"]).alias("after")), check)

    return _once(parse_enclosed(value, envelope_schema(spec, extra=extra)), cast)


def log_columns(spec: TableSpec) -> list[str]:
    return ["kafka_partition", "seq", "ts_ms", "op"] + spec.log_columns()
