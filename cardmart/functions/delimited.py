"""Expressions for parsing semicolon-delimited lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field (quotes escaped by doubling) or an unquoted field, then the delimiter.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and ignoring delimiters inside them."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ";"))


def unquote(field: Column) -> Column:
    """If the field is quoted, strip its enclosing quotes and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
