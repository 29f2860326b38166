"""Feed pages read as text, where Spark's JSON functions lose what the text says.

They reject a body as a whole if it breaks off, and they read ``12`` and ``12.0``
alike. The functions here keep what stands before an error, and tell how a number
was written.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SPACE = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON")


# Numbers are only told apart, so their digits are not worked out.
_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=lambda _: 0, parse_float=lambda _: 0.0)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _past(text: str, at: int, mark: str) -> int:
    """The place after ``mark`` and white space, which must follow at ``at``."""
    at = _skip(text, at)
    if text[at : at + 1] != mark:
        raise ValueError(f"no {mark} at {at}")
    return _skip(text, at + 1)


def intact_part(body: str | None) -> tuple[int | None, list[str]]:
    """``total_count`` and the texts of all ``results`` that are complete before the body's first error."""
    total, results = None, []
    try:
        at = _past(body or "", 0, "{")
        while True:
            key, at = _DECODER.raw_decode(body, at)
            if not isinstance(key, str):
                break
            at = _past(body, at, ":")
            if key == "results" and body[at : at + 1] == "[":
                results, at = [], _skip(body, at + 1)
                while results or body[at : at + 1] != "]":
                    end = _DECODER.raw_decode(body, at)[1]
                    results.append(body[at:end])
                    at = _skip(body, end)
                    if body[at : at + 1] != ",":
                        break
                    at = _skip(body, at + 1)
                at = _past(body, at, "]")
            else:
                end = _DECODER.raw_decode(body, at)[1]
                if key == "total_count" and re.fullmatch("[0-9]{1,18}", body[at:end]):
                    total = int(body[at:end])
                at = end
            at = _past(body, at, ",")
    except (ValueError, RecursionError):
        pass
    return total, results


@pandas_udf(T.StructType([T.StructField("total_count", T.LongType()), T.StructField("results", T.ArrayType(T.StringType()))]))
def intact_results(body: pd.Series) -> pd.DataFrame:
    """:func:`intact_part` of each page body; nothing for a body that is null or no JSON object."""
    return pd.DataFrame([intact_part(b) for b in body], columns=["total_count", "results"]).astype({"total_count": "Int64"})


_TYPES = {bool: "boolean", int: "integer", float: "number", str: "string", dict: "object", list: "list"}


def field_types(record: dict) -> set[tuple[str, str]]:
    """Path and JSON type of every field of a record, also of the objects within it."""
    found, objects = set(), [("", record)]
    while objects:
        prefix, fields = objects.pop()
        for key, value in fields.items():
            found.add((prefix + key, _TYPES.get(type(value), "null")))
            if isinstance(value, dict):
                objects.append((f"{prefix}{key}.", value))
    return found


def count_field_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records with each field and type, by ``feed`` and ``day``; field null counts all records."""
    for batch in batches:
        counts = Counter()
        for feed, day, body in zip(batch["feed"], batch["day"], batch["body"]):
            try:
                page = _DECODER.decode(body or "")
            except (ValueError, RecursionError):
                continue
            results = page.get("results") if isinstance(page, dict) else None
            for record in results if isinstance(results, list) else []:
                if isinstance(record, dict):
                    counts[feed, day, None, None] += 1
                    # A lone half of a surrogate pair can't be written as UTF-8.
                    counts.update((feed, day, f.encode("utf-8", "replace").decode(), t) for f, t in field_types(record))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["feed", "day", "field", "json_type", "n"])
