"""Pure-Python reference implementation of the message rules, used to verify the Spark logic."""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import to_hour_key

ABSENT = object()
FEE_NAMES = ("fastestFee", "halfHourFee", "hourFee", "economyFee", "minimumFee")

# Maps each source tag to its fields as (JSON path, bit width). Non-numeric fields have no width.
PATHS = {
    "price": [(("bitcoin", "usd"), 32)],
    "blocktip": [(("height",), 64), (("hash",), None)],
    "fees": [((name,), 32) for name in FEE_NAMES],
}
NUMBER = re.compile(r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*", re.ASCII)


def classify_message(text: str | None, missing_policy: str = "zero") -> tuple:
    """Return ``(verdict, reason, tag, event_time, event_hour)`` plus the eight payload columns."""

    def build_empty_result(
        verdict: str, reason: str | None, tag: str | None = None
    ) -> tuple:
        return (verdict, reason, tag, *[None] * 10)

    message = _parse_first_json_value(text or "")
    if not isinstance(message, dict):
        return build_empty_result("bad", "malformed_message")
    if "source" not in message:
        return build_empty_result("bad", "missing_source")
    tag = message["source"] if isinstance(message["source"], str) else None
    if tag not in PATHS:
        return build_empty_result("unrouted", None, tag)
    for name in ("timestamp", "data"):
        if name not in message:
            return build_empty_result("bad", f"missing_{name}", tag)
    data = message["data"] if isinstance(message["data"], str) else ""
    payload = _parse_first_json_value(data)
    if payload is ABSENT and data.strip(" \t\r\n\f\v"):
        return build_empty_result("bad", "malformed_payload", tag)
    millis = _to_integer(message["timestamp"], 64)
    if millis is None and missing_policy == "null":
        return build_empty_result("bad", "unreadable_timestamp", tag)
    try:
        event_time = datetime(1970, 1, 1) + timedelta(milliseconds=millis or 0)
    except OverflowError:
        event_time = datetime.max
    if event_time.year > 2147:
        return build_empty_result("bad", "time_out_of_range", tag)
    values = [
        _extract_field(payload, path, bits, missing_policy) if feed == tag else None
        for feed, fields in PATHS.items()
        for path, bits in fields
    ]
    return ("routed", None, tag, event_time, to_hour_key(event_time), *values)


def _parse_first_json_value(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_float=Decimal, parse_constant=reject_constant)
    text = text.lstrip(" \t\r\n")
    try:
        value, end = decoder.raw_decode(text)
    except ValueError:
        return ABSENT
    # A bare number must end at whitespace or end of input: "502 Bad Gateway" parses, "5xx" doesn't.
    has_invalid_suffix = text[end - 1].isdigit() and text[end : end + 1].strip(
        " \t\r\n"
    )
    return ABSENT if has_invalid_suffix else value


def _extract_field(value, path: tuple[str, ...], bits: int | None, missing_policy: str):
    for name in path:
        value = value.get(name, ABSENT) if isinstance(value, dict) else ABSENT
    if bits:
        number = _to_integer(value, bits)
        return 0 if number is None and missing_policy == "zero" else number
    if isinstance(value, str) or missing_policy == "null":
        return value if isinstance(value, str) else None
    return (
        "" if value is ABSENT or isinstance(value, dict | list) else json.dumps(value)
    )


def _to_integer(value, bits: int) -> int | None:
    if isinstance(value, str) and NUMBER.fullmatch(value):
        value = Decimal(value.strip())
    if not isinstance(value, int | Decimal) or not -(
        2 ** (bits - 1)
    ) - 1 < value < 2 ** (bits - 1):
        return None
    return int(value)
