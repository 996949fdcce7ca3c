"""JSON codec for transaction and feed messages, as Column expressions.

Parsing runs inside the JVM with ``from_json`` (Jackson, streaming) and never
raises on bad input: an unreadable message yields null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from .schemas import FEED_FIELDS, MESSAGE_FIELDS
from .times import parse_event_time

# Strict JSON: no single quotes, unquoted names or other lenient extensions.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNonNumericNumbers": "false",
}

# Wire schema of a transaction message. txn_datetime is read as text and parsed
# strictly afterwards; amount is a 32-bit integer, so strings, fractions and
# out-of-range numbers become null while the other fields survive.
WIRE_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType() if name == "amount" else T.StringType())
     for name in MESSAGE_FIELDS]
)

# Timestamp and number layout of feed messages.
FEED_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "ignoreNullFields": "true"}
MESSAGE_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "true"}


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (text input passes through)."""
    return value.cast("string")


def one_json_value(text: Column) -> Column:
    """The text if it is exactly one JSON value, else null.

    Spark's parsers stop after the first value, so a second message or other text behind it
    would be lost unseen. As an array item, anything but one value changes the array's length,
    unless it closes the array itself; then it is no value of an object's field. Only a text with a
    closing bracket can do that, so others are parsed once here.
    """
    one_item = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    one_field = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit(',"w":0}')))) == 2
    return F.when(one_item & (~F.contains(text, F.lit("]")) | one_field), text)


def unwrap_json_string(text: Column) -> Column:
    """If the text is a JSON string whose content is a JSON object, return that content.

    Plain objects and everything else pass through unchanged, so a wrapped and a
    plain message decode alike.
    """
    # Only texts that start with a quote are parsed a second time.
    inner = F.get_json_object(one_json_value(text), "$")
    is_wrapped = F.ltrim(text).startswith('"') & F.ltrim(inner).startswith("{")
    return F.when(is_wrapped, inner).otherwise(text)


CORRUPT_FIELD = "_corrupt_record"


def parse_wire(text: Column, fields: list[str] | None = None, flag_corrupt: bool = False) -> Column:
    """The raw parsed message: a struct of the wire fields, null unless the text is one JSON value.

    With ``flag_corrupt`` the struct also carries ``_corrupt_record``, which the
    same parse leaves null exactly when the text is a JSON object whose fields all
    have their declared types.
    """
    wanted = fields or MESSAGE_FIELDS
    schema = T.StructType([f for f in WIRE_SCHEMA.fields if f.name in wanted])
    options = dict(PARSE_OPTIONS)
    if flag_corrupt:
        schema = schema.add(CORRUPT_FIELD, T.StringType())
        options["columnNameOfCorruptRecord"] = CORRUPT_FIELD
    return F.from_json(one_json_value(text), schema, options)


def parse_message(text: Column, fields: list[str] | None = None, raw: Column | None = None) -> Column:
    """Parse message text into a struct of the message fields (``txn_datetime`` typed).

    ``fields`` limits the struct to the fields a job needs, so the parser skips
    the rest of each message. ``raw`` reuses an existing ``parse_wire`` result.
    """
    wanted = fields or MESSAGE_FIELDS
    raw = raw if raw is not None else parse_wire(text, wanted)
    return F.struct(*[
        (parse_event_time(raw[name]) if name == "txn_datetime" else raw[name]).alias(name)
        for name in wanted
    ])


def feed_value(columns: dict[str, Column] | None = None) -> Column:
    """Compact JSON feed value from columns named as ``FEED_FIELDS``; nulls left out."""
    cols = [(columns or {}).get(name, F.col(name)).alias(name) for name in FEED_FIELDS]
    return F.to_json(F.struct(*cols), FEED_JSON_OPTIONS)


def message_value(columns: list[str] | None = None) -> Column:
    """UTF-8 JSON bytes of a transaction message; amount a number, other fields strings."""
    names = columns or MESSAGE_FIELDS
    cols = [
        F.col(n).cast("int").alias(n) if n == "amount"
        else F.date_format(F.col(n), "yyyy-MM-dd HH:mm:ss").alias(n) if n == "txn_datetime"
        else F.col(n).cast("string").alias(n)
        for n in names
    ]
    return F.encode(F.to_json(F.struct(*cols), MESSAGE_JSON_OPTIONS), "UTF-8")
