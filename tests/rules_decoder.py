"""A plain-Python statement of the decoding rules, record by record, used as the
brute-force check of the Spark decoder."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

STATUS_NAMES = ("SUCCESS", "FAIL")


class _Reject(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def _strict_object(text: str):
    # Fractions stay exact; of a repeated key the last value counts.
    return json.loads(text, parse_constant=_no_constants, parse_float=Decimal)


def _string(obj, name):
    if name not in obj or obj[name] is None:
        return None
    x = obj[name]
    if isinstance(x, (dict, list)):
        raise _Reject()
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    return json.dumps(float(x) if isinstance(x, Decimal) else x)


def _epoch(obj, name):
    if name not in obj or obj[name] is None:
        return 0
    x = obj[name]
    if isinstance(x, bool) or isinstance(x, (dict, list)):
        raise _Reject()
    if isinstance(x, int):
        return x
    if isinstance(x, Decimal):
        return int(x)
    try:
        d = Decimal(x.strip())
    except (InvalidOperation, AttributeError):
        raise _Reject()
    if not d.is_finite():
        raise _Reject()
    return int(d)


def _parse(value: bytes | None):
    """Returns ('null_value' | 'malformed_json', None) or ('valid', obj)."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "malformed_json", None
    if text.strip(" \t\r\n") == "":
        return "null_value", None
    try:
        obj = _strict_object(text)
    except ValueError:
        return "malformed_json", None
    if obj is None:
        return "null_value", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    return "valid", obj


def decode_request(value):
    outcome, obj = _parse(value)
    if outcome != "valid":
        return outcome, None
    try:
        return "valid", (_epoch(obj, "eventTime"), _string(obj, "paymentUID"),
                         _string(obj, "correlationId"), _string(obj, "payload"))
    except _Reject:
        return "malformed_json", None


def decode_response(value):
    outcome, obj = _parse(value)
    if outcome != "valid":
        return outcome, None
    try:
        bid, payload = _string(obj, "bookingRequestId"), _string(obj, "payload")
    except _Reject:
        return "malformed_json", None
    status = obj.get("status")
    if status is None:
        name = None
    elif isinstance(status, str) and status in STATUS_NAMES:
        name = status
    elif isinstance(status, int) and not isinstance(status, bool) and status in (0, 1):
        name = STATUS_NAMES[status]
    else:
        return "unknown_status", None
    return "valid", (bid, name, payload)
