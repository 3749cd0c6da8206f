"""Column expressions that tokenise delimited EDI messages.

A message is a run of records, each ended by ``'``.  A record is a two-character
tag followed by ``:``-separated fields.  Every function here returns a Spark
``Column`` built from built-in functions, so tokenising stays inside the JVM and
never round-trips through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_END = "'"
FIELD_SEP = ":"

# Type code position inside the message text: characters 4 to 9 (1-based).
TYPE_START = 4
TYPE_LENGTH = 6
MIN_MESSAGE_CHARS = TYPE_START + TYPE_LENGTH - 1

# Whole-text integer: optional sign, ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A ``00`` record whose field 5 is 12 digits.
HEADER_PATTERN = r"\A00[^:]*:(?:[^:]*:){5}([0-9]{12})(?::|\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(raw: Column | str) -> Column:
    """The message with every CR and LF removed; line breaks carry no meaning."""
    return F.replace(F.replace(_col(raw), F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def message_type(text: Column | str) -> Column:
    """Characters 4 to 9 of the text, case kept; NULL for texts under 9 characters."""
    t = _col(text)
    return F.when(F.length(t) >= MIN_MESSAGE_CHARS, F.substring(t, TYPE_START, TYPE_LENGTH))


def type_of_raw(raw: Column | str) -> Column:
    """The type of a message that may still hold line breaks.  Its first characters tell
    it if no break is among them, so the whole text is seldom searched for breaks."""
    start = clean_text(F.left(_col(raw), F.lit(MIN_MESSAGE_CHARS)))
    return F.when(F.length(start) == MIN_MESSAGE_CHARS, message_type(start)).otherwise(message_type(clean_text(raw)))


def too_short(raw: Column | str, text: Column | str) -> Column:
    """True for a NULL message or a text too short to hold a type code."""
    return _col(raw).isNull() | (F.length(_col(text)) < MIN_MESSAGE_CHARS)


def split_records(text: Column | str) -> Column:
    """Split at every ``'``; trailing empty pieces are dropped, inner ones kept."""
    stripped = F.rtrim(_col(text), F.lit(RECORD_END))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, RECORD_END)
    )


def record_tag(record: Column) -> Column:
    """The first two characters of a record."""
    return F.substring(record, 1, 2)


def record_fields(record: Column) -> Column:
    """Fields of one record: tag and trailing empty fields removed, inner empty kept."""
    stripped = F.rtrim(record, F.lit(FIELD_SEP))
    tag_end = F.instr(stripped, FIELD_SEP)
    fields = F.split(F.substring(stripped, tag_end + 1, F.length(stripped)), FIELD_SEP)
    return F.when(tag_end == 0, F.array().cast("array<string>")).otherwise(fields)


def kept_records(records: Column | str, tags: Sequence[str]) -> Column:
    """Records whose first two characters are one of ``tags``, in message order."""
    tag_list = list(tags)
    return F.filter(_col(records), lambda r: record_tag(r).isin(tag_list))


def flatten_fields(records: Column | str, tags: Sequence[str]) -> Column:
    """The fields of the kept records joined end to end: the positional row."""
    return F.flatten(F.transform(kept_records(records, tags), record_fields))


def doubled_quotes(text: Column | str) -> Column:
    """The text with every ``'`` doubled, as a SQL string literal body would need."""
    return F.replace(_col(text), F.lit("'"), F.lit("''"))


def cell(fields: Column, text: Column, position: int, width: int) -> Column:
    """One projected cell: a field by position, or the escaped text at ``width``."""
    if position == width:
        return doubled_quotes(text)
    return F.get(fields, position)


def parse_int(text: Column | str) -> Column:
    """Read text as a decimal integer with optional sign; NULL when it is not one
    or exceeds the int range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def empty_as_null(text: Column | str) -> Column:
    """Empty text counts as NULL, as in the target database."""
    return F.nullif(_col(text), F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Length in UTF-8 bytes (a Chinese character counts 3)."""
    return F.octet_length(_col(text))


def header_parts(records: Column | str) -> Column:
    """Field 5 of a leading ``00`` record when it is 12 digits, else NULL."""
    return F.nullif(F.regexp_extract(F.get(_col(records), 0), HEADER_PATTERN, 1), F.lit(""))


def _utc_time(digits: Column, with_minutes: bool = True) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("int")

    minutes = part(11, 2) if with_minutes else F.lit(0)
    return F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), minutes, F.lit(0), F.lit("UTC")
    )


def header_time(records: Column | str) -> Column:
    """The header time as a UTC instant: field 5 of a leading ``00`` record when
    it is 12 digits forming a valid ``yyyyMMddHHmm`` time; otherwise NULL.
    Built from its digits in UTC, so the session time zone does not matter."""
    return _utc_time(header_parts(records))


def header_hour(records: Column | str) -> Column:
    """The header time truncated to its UTC hour (NULL when there is none)."""
    digits = header_parts(records)
    return F.when(_utc_time(digits).isNotNull(), _utc_time(digits, with_minutes=False))
