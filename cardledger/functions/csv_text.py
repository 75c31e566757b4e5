"""Strict parsing of raw CSV records.

``from_csv`` tolerates stray quotes, so it would accept truncated or concatenated lines as valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or has no quotes, commas or line breaks.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def split_csv_record(line: Column, n_fields: int) -> Column:
    """Split a record into unquoted fields, converting empty fields to null.

    Returns null unless the record is well formed and has exactly ``n_fields`` fields.
    """
    well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(well_formed, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
