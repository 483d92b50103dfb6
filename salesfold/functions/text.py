"""Text expressions that reproduce how the sales files are read line by line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's String.trim() removes from both ends: U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# Byte order mark that may open a UTF-8 file.
BOM = "﻿"


def java_trim(col: Column) -> Column:
    """Trim U+0000..U+0020 from both ends (Spark's ``trim`` only removes spaces).

    Trimming given characters is slow, so text that begins and ends with others is left as it is.
    """
    bare = (col >= "!") & (F.substring(col, -1, 1) >= "!")
    return F.when(bare, col).otherwise(F.btrim(col, F.lit(JAVA_TRIM_CHARS)))


def strip_bom(value: Column, line_no: Column | None = None) -> Column:
    """Drop one U+FEFF opening a file.

    With ``line_no`` given, only line 1 loses its mark, as a file reader would do;
    a mark anywhere else is ordinary text.
    """
    stripped = F.regexp_replace(value, "^\\x{FEFF}", "")
    if line_no is None:
        return stripped
    return F.when(line_no == 1, stripped).otherwise(value)


def strip_line_end(value: Column) -> Column:
    """Remove the one CR left over from a CRLF line end."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def split_fields(col: Column, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty fields.

    This is the field count Java's ``String.split`` gives: ``"a,b,,"`` has two
    fields and ``",,,"`` has none that count.  Spark's ``split`` keeps trailing
    empties, so the separator is right-trimmed first.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    pattern = "\\t" if sep == "\t" else "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    kept = F.when(col.endswith(sep), F.rtrim(col, F.lit(sep))).otherwise(col)  # trimming is slow, and seldom needed
    return F.split(kept, pattern)
