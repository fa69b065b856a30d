"""Metro station text: tapped names, labels, bare names and padded codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line suffix written after the line number in tapped station text,
# e.g. "3号线泉渡路" is line 3, station 泉渡路.
LINE_SUFFIX = "号线"


def station_label(text: Column) -> Column:
    """Tapped station text to its label: white space and the line suffix
    removed, so ``1号线 A`` becomes ``1A``."""
    return F.regexp_replace(F.regexp_replace(text, r"\s", ""), LINE_SUFFIX, "")


def bare_name(label: Column) -> Column:
    """Label without its leading line digits."""
    return F.regexp_replace(label, r"^[0-9]+", "")


def pad_code(code: Column) -> Column:
    """Station codes of fewer than 4 characters are left-padded with zeros;
    longer codes are kept whole (``lpad`` alone would truncate them)."""
    return F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)


def code_line(code: Column) -> Column:
    """Line number of a padded 4-digit station code (its first two digits)."""
    return F.substring(code, 1, 2).cast("int")


def display_name(line: Column, bare: Column) -> Column:
    """Gate display name: line number, the line suffix, then the bare name."""
    return F.concat(line.cast("string"), F.lit(LINE_SUFFIX), bare)
