"""Plain-Python versions of job rules, used as brute-force checks on small inputs."""

from __future__ import annotations

import base64
import binascii
import json


def strict_json(text):
    """(ok, value) for text holding exactly one JSON value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


def lenient_b64(s: str):
    """Decode like a non-validating base64 reader; None when padding is wrong."""
    s = "".join(ch for ch in s if ord(ch) < 128)
    try:
        return base64.b64decode(s)
    except (binascii.Error, ValueError):
        return None


def triage(body):
    if body is None or body == "":
        return "rejected", "empty_body", None
    ok, env = strict_json(body)
    if not ok:
        return "rejected", "not_json", None
    if not env and env is not True:
        if env in (None, False, 0, "", {}, []):
            return "rejected", "empty_body", None
    if not isinstance(env, dict):
        return "rejected", "not_object", None
    if "message" not in env:
        return "rejected", "no_message", None
    msg = env["message"]
    if not isinstance(msg, dict):
        return "ignored", "message_shape", None
    if "data" not in msg:
        return "ignored", "no_data", None
    data = msg["data"]
    if not isinstance(data, str):
        return "failed", "bad_data", None
    raw = lenient_b64(data)
    if raw is None:
        return "failed", "bad_base64", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "failed", "bad_utf8", None
    ok, payload = strict_json(text)
    if not ok:
        return "failed", "bad_json", None
    if not isinstance(payload, dict):
        return "failed", "payload_not_object", None
    name = payload.get("name")
    name = name if isinstance(name, str) else ""
    if not name:
        return "ignored", "no_name", None
    bucket = payload.get("bucket")
    bucket = bucket if isinstance(bucket, str) else ""
    return "accepted", None, f"gs://{bucket}/{name}"
