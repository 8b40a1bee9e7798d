"""Decoding of topic payloads: UTF-8 bytes holding one JSON object per record.

Two message shapes share the topic: a quote ``{symbol, price, high, low, open,
timestamp}`` and an error ``{symbol, error}``.  Whether a record is an error depends
on the *presence* of the top-level key ``error`` (even with a JSON null value), so
the key set is read through a ``map<string,string>`` parse, while the typed fields
come from a parse to variants: a field that is absent, null or of another JSON type
decodes to null, and the other fields are still filled.  Text that is not exactly one
JSON object, such as an object followed by more text, decodes to null as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six quote fields of a message, with full-precision prices.
QUOTE_FIELDS = ["symbol", "price", "high", "low", "open", "timestamp"]
PRICE_FIELDS = ["price", "high", "low", "open"]

# Stands after the payload in an array: only a single JSON value leaves it in second place.
_END_MARK = ',{"~":"~"}]'
_STRICT = {"allowSingleQuotes": "false"}

# Numbers outside strings, found by passing over everything before them.  They are put
# between marks inside a string, which the JSON reader copies as it is.
_BEFORE_NUMBER = r'\G((?:[^"0-9NI\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
_NUMBER = (r"(-?(?:(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+|Infinity)|NaN)"
           r"(?![0-9A-Za-z.+\-])")
_NUMBER_MARK = "\ue000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value="value") -> Column:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def payload_json(value="value") -> Column:
    """Payload bytes as text to parse: null when they are not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


def parse_object(text, schema: str) -> Column:
    """``text`` parsed as ``schema`` (a map, or a struct with a field ``~ STRING``), or
    null when it is not exactly one JSON object."""
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(_END_MARK)), f"array<{schema}>", _STRICT)
    # The lambda names the parse, so that it is not repeated for each use.
    return F.transform(F.array(values), lambda v: F.when(
        (F.size(v) == 2) & (F.get(v, F.lit(1))["~"] == "~"), F.get(v, F.lit(0))))[0]


def _is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")


def json_number(v: Column) -> Column:
    """A variant as a double when it is a JSON number (bare ``NaN`` included), else null."""
    return F.when(_is_number(v), F.try_variant_get(v, "$", "double"))


def payload_map(text="text") -> Column:
    """Top-level fields of a JSON-object payload as text, or null when the payload is
    null, empty, not JSON, truncated, followed by more text, an array or a scalar."""
    return parse_object(text, "map<string,string>")


def payload_keys(text="text") -> Column:
    """Top-level keys of a JSON-object payload, or null when it is not one object."""
    return F.map_keys(payload_map(text))


def payload_symbol(text="text") -> Column:
    """Top-level field ``symbol`` as text (a JSON number gives its digits), or null when
    absent, of another type or when the payload is not one JSON object."""
    parsed = parse_object(text, "struct<`~` STRING, symbol VARIANT>")
    return F.transform(F.array(parsed), lambda q: _text_or_number(q["symbol"], symbol_digits(text)))[0]


def is_object_payload(text="text") -> Column:
    """True when the payload is exactly one JSON object (``{}`` included)."""
    return payload_keys(text).isNotNull()


def is_error_payload(text="text") -> Column:
    """True when the payload is a JSON object with a top-level key ``error``."""
    return F.coalesce(F.array_contains(payload_keys(text), F.lit("error")), F.lit(False))


def _text_only(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def _text_or_number(v: Column, digits: Column | None = None) -> Column:
    """A variant as text; ``digits`` holds a number as written, which a variant does not keep."""
    number = v.cast("string") if digits is None else F.coalesce(digits, v.cast("string"))
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string")).when(_is_number(v), number)


def symbol_digits(text="text") -> Column:
    """Field ``symbol`` as written (``1.50``, ``1e3``) where it may be a number, else null."""
    return F.when(_col(text).rlike(r'"symbol"\s*:\s*[-0-9NI]'), dynamic_fields(text)["symbol"])


def parse_quote(text="text") -> Column:
    """The payload parsed once into variants of the quote fields (select it as a column,
    then take its fields with :func:`quote_columns`)."""
    return parse_object(text, f"struct<`~` STRING, {', '.join(f'{c} VARIANT' for c in QUOTE_FIELDS)}>")


def quote_columns(parsed, price_type: str = "double", typed_symbol: bool = False,
                  digits: Column | None = None) -> list:
    """The six quote fields of a parsed-quote column.

    ``typed_symbol`` keeps the symbol only when it is a JSON string; otherwise a JSON
    number gives its digits, as written if ``digits`` (:func:`symbol_digits`) is given.
    ``price_type="float"`` rounds prices to 32 bits.
    """
    q = _col(parsed)
    symbol = _text_only(q["symbol"]) if typed_symbol else _text_or_number(q["symbol"], digits)
    prices = [json_number(q[p]).cast(price_type).alias(p) for p in PRICE_FIELDS]
    return [symbol.alias("symbol"), *prices, _text_only(q["timestamp"]).alias("timestamp")]


def with_quote_fields(df, text, keep, price_type: str = "double", typed_symbol: bool = False):
    """``keep`` columns plus the six quote fields decoded from ``text``.

    The parse is selected as one column before its fields are taken: extracting the
    fields straight from the parse lets the optimizer split it into one parse per
    field."""
    keep = list(keep)
    if typed_symbol:
        parsed = df.select(*keep, parse_quote(text).alias("_quote"))
        return parsed.select(*keep, *quote_columns("_quote", price_type, typed_symbol))
    parsed = df.select(*keep, parse_quote(text).alias("_quote"), symbol_digits(text).alias("_digits"))
    return parsed.select(*keep, *quote_columns("_quote", price_type, digits=F.col("_digits")))


def decode_quote(text="text") -> Column:
    """Struct of the six quote fields with double prices (NaN kept), as one column
    expression; jobs use :func:`with_quote_fields`, which parses once."""
    return F.struct(*quote_columns(parse_quote(text), digits=symbol_digits(text)))


def decode_landed_quote(text="text") -> Column:
    """Struct of the six quote fields with prices rounded to 32-bit floats, the
    landing folder's schema, as one column expression."""
    return F.struct(*quote_columns(parse_quote(text), "float", digits=symbol_digits(text)))


def evaluated(df):
    """``df`` with its columns computed once, before any later filter.

    Catalyst pushes a filter on a decoded field below the projection that decodes
    it, which parses the payload again for every condition.  Passing the row through
    a one-element generator keeps later filters above the decode, so each payload is
    parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def dynamic_fields(text="text") -> Column:
    """Schema-free view of a payload: top-level key -> value text.

    Strings lose their quotes, numbers and literals stay as written, nested values are
    their JSON text and JSON null is a null map value.
    """
    marked = F.regexp_replace(_col(text), _BEFORE_NUMBER + _NUMBER, f'$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"')
    return F.transform_values(payload_map(marked), lambda _k, v: F.regexp_replace(
        v, f'"?{_NUMBER_MARK}([^{_NUMBER_MARK}]*){_NUMBER_MARK}"?', "$1"))
