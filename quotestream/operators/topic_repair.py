"""Repairs of the stored topic: leaked access tokens and quotes in unusual form."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from quotestream.functions.payloads import PRICE_FIELDS, payload_json
from quotestream.functions.responses import TOKEN_MASK
from quotestream.functions.times import parse_quote_ts
from quotestream.operators.cleaning import judged_topic_quotes, usable_price
from quotestream.operators.messages import POSITION

#: A token in a payload also ends at a backslash, so that JSON strings stay whole.
_PAYLOAD_TOKEN = r"""token=([^&\s"'()\\]+)"""

_QUOTES = ArrayType(StructType([
    StructField("item", IntegerType()), StructField("symbol", StringType()), StructField("timestamp", StringType()),
    *(StructField(p, DoubleType()) for p in PRICE_FIELDS)]))


def mask_topic_tokens(messages: DataFrame) -> DataFrame:
    """Mask the access tokens in all payloads; ``masked`` counts them per record.

    Payloads are read as one character per byte, so all other bytes stay as they are, also
    in payloads that are not valid text.  Masked tokens are not counted again.
    """
    text = F.decode("value", "ISO-8859-1")
    leaks = F.contains("value", F.lit(b"token="))
    tokens = F.filter(F.regexp_extract_all(text, F.lit(_PAYLOAD_TOKEN), 1), lambda token: token != TOKEN_MASK)
    clean = F.encode(F.regexp_replace(text, _PAYLOAD_TOKEN, f"token={TOKEN_MASK}"), "ISO-8859-1")
    return messages.withColumns({"value": F.when(leaks, clean).otherwise(F.col("value")),
                                 "masked": F.when(leaks, F.size(tokens)).otherwise(0)})


class _Number(str):
    """A JSON number as written."""


def _fields(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """Fields by lower-case name.  The name in lower case wins, then the first."""
    fields = {}
    for name, value in pairs:
        if name == name.lower():
            fields[name] = value
    for name, value in pairs:
        fields.setdefault(name.lower(), value)
    return fields


def _text(value: object) -> str | None:
    # Half of a surrogate pair, which an escape can name, has no UTF-8 form.
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def _price(value: object) -> float | None:
    if isinstance(value, _Number) or isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        return float(value)
    return None


@F.udf(_QUOTES, useArrow=True)
def _loose_quotes(text: str | None) -> list[tuple] | None:
    """The quotes in a payload, as one object or an array of them."""
    try:
        value = json.loads(text or "", object_pairs_hook=_fields, parse_int=_Number, parse_float=_Number,
                           parse_constant=_Number)
    except (ValueError, RecursionError):
        return None
    quotes = []
    for item, fields in enumerate(value if isinstance(value, list) else [value], 1):
        if isinstance(fields, dict) and "error" not in fields:
            symbol, timestamp = fields.get("symbol"), fields.get("timestamp")
            quotes.append((item, _text(symbol), None if isinstance(timestamp, _Number) else _text(timestamp),
                           *(_price(fields.get(p)) for p in PRICE_FIELDS)))
    return quotes


def salvage_rejected_quotes(messages: DataFrame) -> DataFrame:
    """Usable quotes in records that normal decoding rejects for their form.

    Field names may be in any case, prices may be decimal text, and an array stands for the
    objects in it; ``item`` is the place there, from 1.  Errors, and payloads that are not
    JSON, give no row.  Only rejected payloads that hold an object are sent to Python.
    """
    rejected = judged_topic_quotes(messages, [*POSITION, "value"], typed_symbol=False).where("NOT usable")
    text = payload_json("value")
    found = rejected.where(text.contains("{")).select(*POSITION, F.inline(_loose_quotes(text)))
    rows = found.select(*POSITION, "item", "symbol", parse_quote_ts("timestamp").alias("ts"), *PRICE_FIELDS)
    return rows.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & usable_price("price"))
