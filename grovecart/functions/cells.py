"""Cell-level expressions for untyped text tables.

A cell is *numeric* when Java's ``Double.valueOf`` accepts it: surrounding
control characters and spaces are allowed, ``NaN``/``Infinity`` are accepted in
exactly that spelling, and lower-case ``nan``/``inf`` or the empty string are not.
Spark's ``try_cast(... AS double)`` calls the same Java parser but also accepts the
lower-case special literals, so those are excluded here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java spells the non-finite literals exactly like this (an optional sign first);
# characters up to U+0020 around the number are ignored, as String.trim does.
JAVA_SPECIAL = r"^[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*$"

# A CSV field after its separating comma: spaces and a double-quoted run (doubled
# quotes inside, commas allowed) with any unquoted tail, or else everything up to the
# next comma. The line is scanned with a comma in front, so every match is
# non-empty and no field is skipped after an empty one.
_CSV_FIELD = r',( *+"(?:[^"]++|"")*+"[^,]*|[^,]*)'
_QUOTED = r'(?s)^( *+)"((?:[^"]++|"")*+)"(.*)$'


def parse_number(c: Column) -> Column:
    """The cell as a double when it is numeric in Java's syntax, else null."""
    cast = c.try_cast("double")
    finite = ~F.isnan(cast) & (F.abs(cast) != F.lit(float("inf")))
    return F.when(finite | c.rlike(JAVA_SPECIAL), cast)


def is_number(c: Column) -> Column:
    """True when the cell is numeric in Java's syntax (never null)."""
    return F.coalesce(parse_number(c).isNotNull(), F.lit(False))


def strip_trailing_cr(c: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(c, r"\r\z", "")


def csv_raw_fields(line: Column) -> Column:
    """Split one CSV line at its separating commas, quoted fields still quoted.

    A field that starts with a double quote, or with spaces and then one, runs to its
    closing quote and may contain commas. Nothing is trimmed and trailing empty fields are kept, so the
    array's size is the line's field count.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """A raw CSV field's value: quotes removed and doubled quotes halved if quoted.

    Spaces before the opening quote stay: `` "a, b"`` is `` a, b``.
    """
    quoted = field.contains('"') & field.rlike(_QUOTED)
    inner = F.replace(F.regexp_extract(field, _QUOTED, 2), F.lit('""'), F.lit('"'))
    return F.when(
        quoted, F.concat(F.regexp_extract(field, _QUOTED, 1), inner, F.regexp_extract(field, _QUOTED, 3))
    ).otherwise(field)


def csv_fields(line: Column) -> Column:
    """All fields of one CSV line, unquoted (see :func:`csv_raw_fields`)."""
    return F.transform(csv_raw_fields(line), unquote)


def six_places(c: Column) -> Column:
    """A probability written with exactly six decimals, rounded half-even."""
    return F.call_function("format_number", c, F.lit("#0.000000"))
