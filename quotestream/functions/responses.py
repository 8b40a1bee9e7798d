"""Classification of raw API poll results.

A poll is a usable quote when the client raised nothing, the status is 200 and the
body is one JSON object holding all four keys ``c``, ``h``, ``l`` and ``o`` (current
price, day high, day low, day open; values may be null).  Everything else becomes an
error message: the client exception text with access tokens masked, or a fixed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotestream.functions.payloads import json_number, parse_object, payload_keys

#: Error text the producer publishes for an unusable response.
INVALID_RESPONSE = "Invalid API response"

#: Body keys of the quote API: current price, day high, day low, day open.
BODY_KEYS = ["c", "h", "l", "o"]

# A token value runs to the next '&', blank, quote, parenthesis or end of text.
TOKEN_VALUE = r"""[^&\s"'()]"""
TOKEN_MASK = "***"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_body_keys(keys) -> Column:
    """True when a key array (null for a body that is not one JSON object) holds all
    of ``c``, ``h``, ``l`` and ``o``."""
    k = _col(keys)
    return F.coalesce(F.forall(F.array(*[F.lit(x) for x in BODY_KEYS]), lambda x: F.array_contains(k, x)),
                      F.lit(False))


def is_quote_response(status="status", body="body", exception="exception", keys=None) -> Column:
    """True for a poll that carries a usable quote body.  ``keys`` may name an
    already computed key array of the body."""
    body_keys = payload_keys(body) if keys is None else _col(keys)
    return (_col(exception).isNull() & F.coalesce(_col(status) == 200, F.lit(False))
            & has_body_keys(body_keys))


def body_prices(body="body") -> Column:
    """Struct ``c, h, l, o`` as doubles; JSON null or a non-number gives null."""
    parsed = parse_object(body, f"struct<`~` STRING, {', '.join(f'{k} VARIANT' for k in BODY_KEYS)}>")
    return F.transform(F.array(parsed), lambda b: F.struct(*[json_number(b[k]).alias(k) for k in BODY_KEYS]))[0]


def mask_tokens(text) -> Column:
    """Replace the value after every ``token=`` with ``***``."""
    return F.regexp_replace(_col(text), f"token={TOKEN_VALUE}*", f"token={TOKEN_MASK}")


def token_leaks(text) -> Column:
    """Number of unmasked token values in a text (0 for null)."""
    found = F.regexp_extract_all(_col(text), F.lit(f"token=({TOKEN_VALUE}+)"), 1)
    return F.coalesce(F.size(F.filter(found, lambda v: v != F.lit(TOKEN_MASK))), F.lit(0))
