"""Parse raw CSV till exports into typed order lines.

Spark's CSV reader is too permissive to decide what to quarantine: it accepts unclosed quotes, ``+3``, ``1e5``
and padded numbers. Each line is therefore validated against the exact record grammar first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import REQUIRED_COLUMNS

# Possessive quantifiers never backtrack, so a line of any length is matched in linear time.
_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"-?[0-9]++"
_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

# Field name -> (Spark type, value pattern), in record order. Free-text fields have no pattern.
_FIELDS = {
    "ticket_id": ("bigint", _INTEGER_PATTERN),
    "item_name": ("string", None),
    "item_count": ("bigint", _INTEGER_PATTERN),
    "location": ("string", None),
    "order_timestamp": ("timestamp_ntz", _TIMESTAMP_PATTERN),
    "lat": ("double", _DECIMAL_PATTERN),
    "long": ("double", _DECIMAL_PATTERN),
}
_RECORD_PATTERN = ",".join(
    f'(?:"(?:{pattern})?"|(?:{pattern})?)' if pattern else _TEXT_PATTERN
    for _, pattern in _FIELDS.values()
)
_HEADER_PATTERN = ",".join(f'(?:"{name}"|{name})' for name in _FIELDS)

STATUSES = ("ok", "incomplete", "malformed", "header", "blank")


def parse_till_lines(exports_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and seven typed columns. Invalid lines never fail the job.

    The status is ``blank``, ``header``, ``malformed``, ``incomplete`` (a required field is empty) or ``ok``.
    The typed columns are populated only for ``incomplete`` and ``ok`` lines.
    """
    raw_line = F.col("raw_line")
    raw_fields = F.when(~raw_line.contains('"'), F.split(raw_line, ",")).otherwise(
        F.regexp_extract_all(
            F.concat(raw_line, F.lit(",")), F.lit(f"({_TEXT_PATTERN}),")
        )
    )
    # Exploding a one-element array keeps the same rows but stops Spark inlining the regex into each later predicate.
    split_df = exports_df.withColumn(
        "_fields",
        F.explode(
            F.array(F.when(raw_line.rlike(rf"\A{_RECORD_PATTERN}\z"), raw_fields))
        ),
    )
    unquoted_df = split_df.withColumns(
        {f"_{name}": _unquote_field(position) for position, name in enumerate(_FIELDS)}
    )
    typed_df = unquoted_df.selectExpr(
        "*",
        *(
            f"try_cast(_{name} AS {dtype}) AS {name}"
            for name, (dtype, _) in _FIELDS.items()
        ),
    )

    # A value can match the grammar but fail the cast, e.g. a 64-bit overflow or February 30.
    cast_failed = " OR ".join(
        f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in _FIELDS
    )
    validated_df = typed_df.withColumn(
        "_well_formed", F.expr(f"_fields IS NOT NULL AND NOT ({cast_failed})")
    )
    is_incomplete = F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
    status = (
        F.when(
            F.col("_well_formed"), F.when(is_incomplete, "incomplete").otherwise("ok")
        )
        .when(raw_line.isNull() | (raw_line == ""), "blank")
        .when(raw_line.rlike(rf"\A{_HEADER_PATTERN}\z"), "header")
        .otherwise("malformed")
    )
    value_cols = (
        F.expr(f"if(_well_formed, {name}, NULL) AS {name}") for name in _FIELDS
    )
    return validated_df.select(*exports_df.columns, status.alias("status"), *value_cols)


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of valid lines, with their source file name and line ID."""
    return parsed_df.filter(F.col("status") == "ok").select(
        *_FIELDS, "file_name", "line_id"
    )


def filter_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed and incomplete lines for manual review, with their raw text and any parsed values."""
    return parsed_df.filter(F.col("status").isin("malformed", "incomplete"))


def filter_skipped_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, line ID and status of header and blank lines."""
    return parsed_df.filter(F.col("status").isin("header", "blank")).select(
        "file_name", "line_id", "status"
    )


def _unquote_field(position: int) -> Column:
    field = f"_fields[{position}]"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(
        f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""
    )
