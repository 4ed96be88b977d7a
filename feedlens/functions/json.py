"""JSON record parsing and writing shared by topics, streams and envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer options: keep NULL fields as explicit nulls.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def parse_json_records(
    df: DataFrame,
    column: str,
    schema: T.StructType,
    keep: dict | None = None,
    options: dict | None = None,
    extra: dict | None = None,
) -> DataFrame:
    """Parse a JSON text column against ``schema`` and flatten its fields.

    Spark's permissive parser gives the behaviour the feeds need: unknown
    fields are ignored, a field whose value does not fit its type is NULL, and
    text that is not a JSON object gives all-NULL fields. ``keep`` maps output
    names to columns carried beside the parsed fields; ``extra`` maps names to
    further columns added after them.
    """
    keep = keep or {}
    carried = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in keep.items()]
    parsed = json_object(F.col(column), schema, options)
    # The record's fields come out of a one-element generator rather than a
    # projection, so filters on them (such as the not-NULL key filter a join
    # infers) stay above it instead of being rewritten into a second parse.
    added = [c.alias(name) for name, c in (extra or {}).items()]
    return df.select(*carried, F.inline(F.array(parsed)), *added)


def json_object(text: Column, schema: T.StructType, options: dict | None = None) -> Column:
    """The fields of a text that is exactly one JSON object; NULL for any other text.

    Spark's parser stops after the first value. The text is therefore parsed as
    the only element of an array with a marker behind it, which trailing text,
    a second object or a missing bracket would hide. A text that closes the array
    itself shows by further keys.
    """
    whole = F.concat(F.lit('{"r":['), text, F.lit('],"e":1}'))
    around = T.StructType([T.StructField("r", T.ArrayType(schema)), T.StructField("e", T.IntegerType())])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", **(options or {})}
    closed = text.contains("]") & (F.size(F.json_object_keys(whole)) != 2)
    parsed = F.array(F.from_json(whole, around, strict))
    only = F.transform(parsed, lambda p: F.when((p["e"] == 1) & (F.size(p["r"]) == 1) & ~closed, F.get(p["r"], 0)))
    return F.get(only, 0)


def format_wall_clock(c: Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss``, with ``.ffffff`` only if needed; zone-free ones keep their clock."""
    text = F.replace(c.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def row_struct(df: DataFrame) -> Column:
    """A struct of all columns, timestamps rendered as wall-clock text."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = format_wall_clock(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(f.name))
    return F.struct(*fields)


def to_json_text(c: Column) -> Column:
    """Serialize a struct as JSON text with explicit nulls."""
    return F.to_json(c, JSON_WRITE_OPTIONS)


def base64_text(c: Column) -> Column:
    """Standard base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(c), r"[\r\n]", "")
