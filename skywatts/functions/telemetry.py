"""Reading fields out of the meters' JSON documents.

A document carries arrays ``production`` and ``consumption`` of objects with
``readingTime`` (epoch seconds) and ``wNow`` (watts).  The production reading
is element 1 of ``production`` (element 0 is a per-inverter summary with an
older or zero time); the consumption reading is element 0 of ``consumption``.

Documents are parsed once with ``try_parse_json`` into a VARIANT, which also
tells well-formed documents from malformed ones.  It rejects an object that
repeats a key; only what it rejects is read again as plain JSON, where the
last value of a key counts.  Leaves are read as text and cast, so numbers written as quoted text are
accepted, while a missing path, a JSON null or a value that isn't a decimal
number gives NULL in that field only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywatts.functions.timegrid import epoch_to_instant

# JSON paths of the two readings (array index is 0-based).
PRODUCTION_TIME_PATH = "$.production[1].readingTime"
PRODUCTION_WATTS_PATH = "$.production[1].wNow"
CONSUMPTION_TIME_PATH = "$.consumption[0].readingTime"
CONSUMPTION_WATTS_PATH = "$.consumption[0].wNow"

# First and last second of the years that a TIMESTAMP covers, 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _listed(blob: Column | str) -> Column:
    """The text as the first element of a JSON array that ends with 1, to show where it ends."""
    return F.concat(F.lit("["), _col(blob), F.lit(",1]"))


def parse_document(blob: Column | str) -> Column:
    """VARIANT of the array [document, 1], or NULL when the text is not valid JSON or repeats a key."""
    return F.try_parse_json(_listed(blob))


def is_object_document(blob: Column | str, doc: Column) -> Column:
    """True for text that parses as exactly one JSON object.

    Text after the object, further objects, arrays and scalars are all rejected.
    """
    starts = F.btrim(_col(blob), F.lit(" \t\r\n")).startswith("{")
    ends = (F.try_variant_get(doc, "$[1]", "string") == "1") & F.try_variant_get(doc, "$[2]", "variant").isNull()
    single = starts & ends
    again = F.from_json(_listed(blob), "array<string>")
    repeated = (F.size(again) == 2) & F.get(again, F.lit(0)).startswith("{") & (F.get(again, F.lit(1)) == "1")
    return F.coalesce(F.when(doc.isNotNull(), single).otherwise(repeated), F.lit(False))


def leaf_text(blob: Column | str, doc: Column, path: str) -> Column:
    """The value at ``path``, one of the paths of readings, as text without spaces around it."""
    parsed = F.try_variant_get(doc, path.replace("$", "$[0]", 1), "string")
    array, index, field = re.fullmatch(r"\$\.(\w+)\[(\d+)\]\.(\w+)", path).groups()
    again = F.from_json(_col(blob), f"{array} array<struct<{field}: string>>")
    return F.trim(F.when(doc.isNotNull(), parsed).otherwise(F.get(again[array], F.lit(int(index)))[field]))


def instant(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP; NULL beyond what one can hold."""
    return epoch_to_instant(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def epoch_value(text: Column) -> Column:
    """Text of epoch seconds as a TIMESTAMP; NULL unless it is a whole number that a TIMESTAMP can hold."""
    return instant(F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")))


def number_value(text: Column) -> Column:
    """Text of a decimal number as a double; NULL for anything else."""
    value = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)
