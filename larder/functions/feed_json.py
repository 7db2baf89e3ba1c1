"""JSON expressions over feed response bodies, evaluated inside the JVM.

They read a body alike in every session.  A key that a record repeats counts with its
last value and does not make its page invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_AFTER = "end of the response body"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
#: A record's fields; a value of another type becomes NULL, so a quoted or fractional id is none.
RECORD = "struct<date: string, product_id: bigint>"


def is_json(body: Column) -> Column:
    """Whether the body is one whole JSON document.

    The parser ignores what follows a document, so the body is read as the first
    element of an array whose second and last element must still be found.
    """
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_AFTER}"]')), "array<string>", STRICT)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == _AFTER), F.lit(False))


def is_data_response(status: Column, body: Column) -> Column:
    """A response is data when it is 2xx, JSON, and not an object with a top-level ``message`` key."""
    message = F.coalesce(F.array_contains(F.json_object_keys(body), "message"), F.lit(False))
    return status.between(200, 299) & is_json(body) & ~message


def records(body: Column) -> Column:
    """The records of a data body: the elements of a top-level array, or
    the whole document as one record when it is not an array.

    What is not an object is a record without fields.
    """
    objects = F.from_json(body, f"array<{RECORD}>", STRICT)
    # One element that is no object makes the whole array unreadable as objects; then each is read alone.
    each = F.transform(F.from_json(body, "array<string>", STRICT), lambda r: F.from_json(r, RECORD, STRICT))
    return F.coalesce(objects, each, F.array(F.lit(None).cast(RECORD)))


def record_date(record: Column) -> Column:
    """``date`` when it is a string ``YYYY-MM-DD`` naming a real day, else NULL."""
    text = record["date"]
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
