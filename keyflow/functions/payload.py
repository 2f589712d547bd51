"""Transaction payloads: JSON objects ``{"name", "amount", "time"}``.

The payload is parsed once into a VARIANT (no schema inference, no
per-row Python) and each field is read with a declared target type:

* ``amount`` becomes a 64-bit integer: integers as they are, fractions and
  numeric text truncated toward zero, ``true`` 1 and ``false`` 0, JSON null
  and any other text 0. A payload without ``amount`` is rejected.
* ``time`` must be a JSON string holding an instant
  ``yyyy-mm-ddThh:mm:ss[.1-9 digits]Z``; it is floored to milliseconds.
* ``name`` is kept when it is a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.instants import parse_instant_millis


# Follows the payload within one array; it is missing there when the payload does not end where it should.
END = "end of payload"


def parse_payload(payload: Column) -> Column:
    """VARIANT of the payload when it is exactly one JSON object; null otherwise.

    The JSON reader stops after the first value, so the payload is read as the
    first of two array elements: text after the object leaves no second one, or a third.
    A payload that repeats a field name is not a valid object.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{END}"]')))

    def whole_object(pair: Column) -> Column:
        v = F.try_variant_get(pair, "$[0]", "variant")
        ends = F.try_variant_get(pair, "$[1]", "string") == END
        more = F.try_variant_get(pair, "$[2]", "variant").isNotNull()
        return F.when(F.schema_of_variant(v).startswith("OBJECT") & ends & ~more, v)

    # Through an array of one, so that the text is parsed once for all three uses.
    return F.get(F.transform(F.array(pair), whole_object), F.lit(0))


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def has_field(v: Column, name: str) -> Column:
    """True when the object holds the field, even with a JSON null value."""
    return field(v, name).isNotNull()


def coerce_amount(v: Column) -> Column:
    """The ``amount`` field as a 64-bit integer, with lenient coercion.

    Numbers and booleans convert directly, dropping any fraction. Of numeric text
    the integer digits count; text with an exponent is read as a double first.
    Anything else (JSON null, other text, objects, out-of-range numbers) becomes 0.
    """
    text = F.when(is_json_string(v, "amount"), F.trim(F.try_variant_get(v, "$.amount", "string")))
    digits = F.regexp_extract(text, r"\A([+-]?\d+)(?:\.\d*)?\z", 1)
    scientific = F.when(text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+\z"), text.try_cast("double"))
    number = F.when(text.isNull(), F.try_variant_get(v, "$.amount", "long"))
    return F.coalesce(number, digits.try_cast("long"), scientific.try_cast("long"), F.lit(0).cast("long"))


def is_json_string(v: Column, name: str) -> Column:
    return F.schema_of_variant(field(v, name)) == "STRING"


def payload_name(v: Column) -> Column:
    """The ``name`` field when it is a JSON string, else null."""
    return F.when(is_json_string(v, "name"), F.try_variant_get(v, "$.name", "string"))


def payload_time_millis(v: Column) -> Column:
    """Epoch milliseconds of the ``time`` field; null when missing or malformed."""
    text = F.when(is_json_string(v, "time"), F.try_variant_get(v, "$.time", "string"))
    return parse_instant_millis(text)
