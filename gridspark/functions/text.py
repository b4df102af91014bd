"""Column expressions that tokenise circuit description records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File kinds of a feeder's circuit description, matched on the file name (case-insensitive).
FILE_KINDS = {
    "coords": r"(?i)^buscoords.*\.dat$",
    "linecodes": r"(?i)^linecodes.*\.dss$",
    "loads": r"(?i)^loads.*\.dss$",
    "master": r"(?i)^master.*\.dss$",
}


def clean_record(line: Column) -> Column:
    """Drop a trailing carriage return and '!' comments, turn tabs into spaces, trim."""
    no_comment = F.regexp_replace(line, r"!.*$", "")
    spaced = F.regexp_replace(no_comment, r"[\t\r\n]", " ")
    return F.regexp_replace(spaced, r"^\s+|\s+$", "")


def tokens(record: Column) -> Column:
    return F.split(record, r"\s+")


def keyword(record: Column, key: str) -> Column:
    """Raw text of a `key=value` field (case-insensitive key), or null when the field is absent."""
    raw = F.regexp_extract(record, rf"(?i)(?:^|\s){key}=(\S*)", 1)
    has = record.rlike(rf"(?i)(?:^|\s){key}=")
    return F.when(has, raw)


def number(text: Column) -> Column:
    """Text to double; non-numeric text gives null (exponents allowed)."""
    return text.try_cast("double")


def integer(text: Column) -> Column:
    return text.try_cast("double").cast("int")


def object_name(record: Column, kind: str) -> Column:
    """Name of a `New <kind>.<name>` record, or null for other records."""
    return F.when(
        record.rlike(rf"(?i)^new\s+{kind}\.\S"),
        F.regexp_extract(record, rf"(?i)^new\s+{kind}\.(\S+)", 1),
    )


def bus_of(terminal: Column) -> Column:
    """Bus name of a terminal: lower-cased text before the first phase dot."""
    return F.lower(F.substring_index(terminal, ".", 1))
