"""Reading the operations agent's three-section replies.

A reply holds ``Operations Summary:``, ``Dispatch JSON:`` and
``API Response:`` sections. A section is the text after its label up to the
next label that follows a blank line, or to the end of the reply; it may
span lines. CRLF is read as LF. Each section is stripped; the two JSON
sections also lose an optional code fence. A missing label or an empty
section gives NULL. Malformed JSON is kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.markdown import strip

LABELS = ["Operations Summary:", "Dispatch JSON:", "API Response:"]
_NEXT = "|".join(LABELS)


def section(text: Column, label: str) -> Column:
    pattern = rf"(?s){label}(.*?)(?=\n[ \t]*\n(?:[ \t]*\n)*(?:{_NEXT})|\z)"
    found = F.regexp_extract(text, pattern, 1)
    present = text.contains(label)
    return F.when(present, strip(found))


def unfence(text: Column) -> Column:
    inner = F.regexp_replace(text, r"\A```(?:json)?", "")
    inner = F.regexp_replace(inner, r"```\z", "")
    return strip(inner)


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def reply_sections(response: Column) -> tuple[Column, Column, Column]:
    """``(ops_summary, dispatch_json, api_response)`` of a reply."""
    text = F.regexp_replace(response, "\r\n", "\n")
    summary = _null_if_empty(section(text, LABELS[0]))
    dispatch = _null_if_empty(unfence(section(text, LABELS[1])))
    api = _null_if_empty(unfence(section(text, LABELS[2])))
    return summary, dispatch, api
