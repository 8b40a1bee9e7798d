"""Column expressions shared by the quotestream operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside the JVM on the executors.
"""

from quotestream.functions.payloads import (
    QUOTE_FIELDS, decode_landed_quote, decode_quote, dynamic_fields, is_error_payload, is_object_payload,
    parse_quote, payload_keys, payload_map, payload_text, quote_columns, with_quote_fields,
)
from quotestream.functions.responses import INVALID_RESPONSE, body_prices, is_quote_response, mask_tokens, token_leaks
from quotestream.functions.times import parse_quote_ts, utc_date, utc_hour, wall_clock_text

__all__ = [
    "QUOTE_FIELDS", "decode_landed_quote", "decode_quote", "dynamic_fields", "is_error_payload",
    "is_object_payload", "parse_quote", "payload_keys", "payload_map", "payload_text", "quote_columns",
    "with_quote_fields", "INVALID_RESPONSE", "body_prices", "is_quote_response", "mask_tokens",
    "token_leaks", "parse_quote_ts", "utc_date", "utc_hour", "wall_clock_text",
]
