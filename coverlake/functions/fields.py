"""Split lines of delimited text into fields.

Spark's CSV reader doesn't expose field counts, fails on very wide lines, and skips lines of control
characters. Loads and checks therefore read raw lines and split them with these expressions.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_blank(line: Column) -> Column:
    """Check whether a line contains more than ASCII whitespace, making it a header or a record."""
    return line.rlike(r"\S")


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, ignoring quoted separators and removing the quotes."""
    sep = re.escape(separator)
    trimmed_line = F.rtrim(line, F.lit("\r"))
    # A quote after a separator opens a quoted field only if the next unescaped quote ends it.
    quoted_content = '(?:[^"]++|"")*+'
    opening_quote = rf'(?:"(?={quoted_content}"(?:{sep}|\z)))?+'
    field_pattern = rf'{sep}{opening_quote}((?<="){quoted_content}|[^{sep}]*+)'
    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), trimmed_line), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(trimmed_line, sep))


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of bounds."""
    field = F.nullif(F.try_element_at(fields, F.lit(position)), F.lit(""))
    return F.replace(field, F.lit('""'), F.lit('"'))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
