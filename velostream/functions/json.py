"""JSON field extraction for message payloads.

Payloads are parsed once per record with ``from_json`` into a struct of text fields (a JSON
number is kept as its text, a quoted value without its quotes), instead of one
``get_json_object`` call per field. Field names are case-sensitive. :func:`object_ok` tells
whether the text was a JSON object; :func:`member` reads a field only from valid objects.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer in JSON text: an optional minus sign followed by decimal digits.
INTEGER_TEXT = r"^-?[0-9]+$"
# The field that stands behind a parsed object, to see where it ends.
END_MARK = "_end_of_text_"


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse JSON text once into a struct of the named members as text; null unless it is one object.

    Select it as its own column and read it with :func:`object_ok` and :func:`member`, so the
    text is parsed once per record however many members are used.
    """
    return parse_schema(text, ", ".join(f"`{n}` STRING" for n in fields))


def parsed_once(*parsed: Column) -> Column:
    """Emit parse results as generator output (one row per record).

    Catalyst may rewrite a filter on a parsed member into the parse expression itself and run
    it below the projection, parsing the text again for every member the filter reads. Columns
    produced by a generator cannot be pushed below it, so each record is parsed exactly once.
    """
    return F.inline(F.array(F.struct(*parsed)))


def object_ok(parsed: Column) -> Column:
    """True when a struct from :func:`parse_object` came from a JSON object."""
    return parsed.isNotNull()


def member(parsed: Column, name: str) -> Column:
    """A member of a parsed object as text; null when missing, JSON null, or not an object."""
    return F.when(object_ok(parsed), parsed[name])


def parse_schema(text: Column, ddl: str) -> Column:
    """Parse JSON text against a declared (possibly nested) schema with Spark's strict typing.

    A quoted number does not fill an integer field. The text is read as the first of two elements of
    an array, the second being a mark: truncated text, or anything after the object, spoils the array
    or moves the mark, and gives null.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":true}}]')),
                       f"ARRAY<STRUCT<{ddl}, `{END_MARK}`: BOOLEAN>>", {"mode": "PERMISSIVE"})
    whole = lambda a: (F.size(a) == 2) & F.coalesce(F.get(a, F.lit(1))[END_MARK], F.lit(False))
    # As a lambda's argument the array is parsed once, though read several times.
    return F.get(F.transform(F.array(both), lambda a: F.when(whole(a), F.get(a, F.lit(0)).dropFields(END_MARK))), F.lit(0))


def strict_int(text: Column) -> Column:
    """Integer text (``5``, ``"5"``, ``-3``) to INT; anything else (``3.7``, ``abc``, overflow) to null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def utf8(binary: Column) -> Column:
    """Binary message bytes as UTF-8 text; null stays null."""
    return binary.cast("string")


def encode_object(cols: Iterable[str], timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX") -> Column:
    """Columns as a JSON object in the given order, writing null members instead of omitting them."""
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "false", "timestampFormat": timestamp_format},
    )
