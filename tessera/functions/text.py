"""Text functions: words, hashtags, lengths, pattern cascades, access logs and messages.

All of them are column expressions evaluated inside Spark's generated code; none
calls back into Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, functions as F


def words(text: Column) -> Column:
    """The pieces of a text between single spaces, trailing empty pieces dropped.

    ``'a  b '`` gives ``['a', '', 'b']``, a text of only spaces gives no words and
    the empty text gives one empty word; null stays null.
    """
    trimmed = F.rtrim(text)
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def hashtags(text: Column) -> Column:
    """Words starting with ``#``, kept exactly as written (case, punctuation, a bare ``#``)."""
    return F.filter(words(text), lambda w: w.startswith("#"))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16LE")), 1)


def split_fields(text: Column, sep: str, count: int) -> list[Column]:
    """The first ``count`` pieces of ``text`` split at the literal ``sep``; missing pieces are null."""
    parts = F.split(text, re.escape(sep), -1)
    return [F.get(parts, i) for i in range(count)]


@dataclass(frozen=True)
class Pattern:
    """A whole-text regular expression whose groups fill the named fields, in order."""

    name: str
    regex: str
    fields: tuple[str, ...]


def regex_cascade(text: Column, patterns: list[Pattern]) -> tuple[Column, dict[str, Column]]:
    """Try whole-text patterns in order; the first that matches fills its fields.

    Returns the matching pattern's name (null if none) and one column per field
    name across all patterns; a field the winning pattern lacks is null.
    Patterns are anchored with ``\\A`` and ``\\z``, since ``$`` would also accept
    a trailing line break.
    """
    anchored = [(p, f"\\A(?:{p.regex})\\z") for p in patterns]
    name = None
    for p, rx in reversed(anchored):
        name = F.when(text.rlike(rx), F.lit(p.name)) if name is None else \
            F.when(text.rlike(rx), F.lit(p.name)).otherwise(name)
    fields: dict[str, Column] = {}
    all_names = []
    for p in patterns:
        for f in p.fields:
            if f not in all_names:
                all_names.append(f)
    for f in all_names:
        expr = F.lit(None).cast("string")
        for p, rx in reversed(anchored):
            if f in p.fields:
                expr = F.when(name == p.name, F.regexp_extract(text, rx, p.fields.index(f) + 1)).otherwise(expr)
        fields[f] = expr
    return name, fields


# Combined web access-log format: optional IPv4 address, client, user, bracketed
# time, quoted request, status, bytes, quoted referer, quoted agent.
ACCESS_LOG = Pattern(
    "combined",
    r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"',
    ("ip", "client", "user", "time_text", "request", "status", "bytes", "referer", "agent"),
)
# Control characters in an order that no log line holds.
SEPARATOR = "\x1e\x1f\x1e"
ACCESS_LOG_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


def access_log_parts(line: Column) -> Column:
    """A log line cut at its fields, for :func:`parse_access_log`; a line that does not fit is one part."""
    # One pass puts every group behind a separator; lines that do not fit stay as they are.
    marks = "".join(f"{SEPARATOR}${i}" for i in range(1, len(ACCESS_LOG.fields) + 1))
    return F.split(F.regexp_replace(line, rf"\A(?:{ACCESS_LOG.regex})\z", marks), SEPARATOR)


def parse_access_log(parts: Column) -> dict[str, Column]:
    """The nine fields of a combined-format log line, typed, plus ``matched`` and ``ts``.

    ``parts`` should be a column of its own, or the line is matched again for every field.
    Unmatched lines give nulls; a missing address is null; ``bytes`` is null for
    ``-`` or anything but digits; ``ts`` parses the bracketed time, null if invalid.
    """
    matched = F.coalesce(F.size(parts) > 1, F.lit(False))
    f = {name: F.when(matched, F.get(parts, i)) for i, name in enumerate(ACCESS_LOG.fields, 1)}
    ip = F.when(f["ip"] != "", f["ip"])
    status = f["status"].try_cast("int")
    bytes_ = F.when(f["bytes"].rlike(r"\A\d+\z"), f["bytes"].try_cast("bigint"))
    inner = F.substring(f["time_text"], F.lit(2), F.length(f["time_text"]) - 2)
    ts = F.when(matched, F.try_to_timestamp(inner, F.lit(ACCESS_LOG_TIME)))
    return {"matched": matched, "ip": ip, "client": f["client"], "user": f["user"],
            "time_text": f["time_text"], "request": f["request"], "status": status, "bytes": bytes_,
            "referer": f["referer"], "agent": f["agent"], "ts": ts}


def reading_message(ts: Column, event_no: Column, value: Column) -> Column:
    """``HH:mm:ss.SSS,event_no,value`` with the value truncated toward zero; nulls as empty fields."""
    pieces = [F.date_format(ts, "HH:mm:ss.SSS"),
              event_no.cast("string"),
              value.try_cast("bigint").cast("string")]
    return F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in pieces])
