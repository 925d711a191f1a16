"""Column expressions that classify and parse raw edge-list lines.

A line is ``src,dst,weight``; fields after the third are ignored.  Everything here is a
built-in Spark expression, so parsing runs inside whole-stage code generation.

Rules, in the order they are applied:

* comment: after dropping leading characters with code point U+0020 or below, the line
  starts with ``//`` (a ``//`` later in the line does not count);
* blank: empty, or only characters with code point U+0020 or below;
* non_finite: the ids are valid and the third field is NaN or an infinity;
* malformed: fewer than three fields, an id that is not a base-10 64-bit integer with an
  optional leading minus, or a weight that is not a finite decimal number;
* parsed: everything else.

Fields are trimmed of spaces and tabs only.  Regular expressions use ``\\A``/``\\z`` so a
trailing line break never matches ``$``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMENT = "comment"
BLANK = "blank"
MALFORMED = "malformed"
NON_FINITE = "non_finite"
UNKNOWN_ENDPOINT = "unknown_endpoint"
PARSED = "parsed"

COMMENT_PATTERN = r"\A[\x00-\x20]*//"
BLANK_PATTERN = r"\A[\x00-\x20]*\z"
ID_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NON_FINITE_PATTERN = r"(?i)\A[+-]?(nan|inf|infinity)\z"


def is_comment(value: Column) -> Column:
    return value.rlike(COMMENT_PATTERN)


def is_blank(value: Column) -> Column:
    return value.rlike(BLANK_PATTERN)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add what :func:`line_tests` reads: the number of fields, the first three, and the ids as numbers.

    They are columns of their own as they are used several times, so a line is split and trimmed once.
    """
    split = lines.select(*lines.columns, F.split("value", ",", 4).alias("_fields"))
    trimmed = [F.btrim(F.get("_fields", i), F.lit(" \t")).alias(name) for i, name in enumerate(("_src", "_dst", "_weight"))]
    fields = split.select(*lines.columns, F.size("_fields").alias("_nf"), *trimmed)
    numbers = {"_src": "bigint", "_dst": "bigint", "_weight": "double"}
    return fields.select(*fields.columns, *[F.col(name).try_cast(kind).alias(f"{name}_number") for name, kind in numbers.items()])


def _id(name: str) -> Column:
    """The number, if its text is an id; most ids are written as Spark writes them and need no pattern."""
    text, number = F.col(name), F.col(f"{name}_number")
    return F.when((number.cast("string") == text) | text.rlike(ID_PATTERN), number)


def line_tests(value: Column) -> Column:
    """Struct of the raw tests on one line of :func:`with_fields`; patterns that cannot match are skipped.

    Fields: ``comment``, ``blank``, ``nf`` (field count, at most 4), ``src`` and ``dst`` (ids when
    their text is a base-10 64-bit integer), ``weight`` (when the text is a decimal
    number) and ``non_finite_text`` (NaN or an infinity).  A line that starts with an id is
    neither a comment nor blank.
    """
    weight, number, no_id = F.col("_weight"), F.col("_weight_number"), F.col("_src_number").isNull()
    return F.struct(
        F.when(no_id, is_comment(value)).otherwise(False).alias("comment"),
        F.when(no_id, is_blank(value)).otherwise(False).alias("blank"),
        F.col("_nf").alias("nf"),
        _id("_src").alias("src"),
        _id("_dst").alias("dst"),
        F.when(weight.rlike(DECIMAL_PATTERN), number).alias("weight"),
        F.when(F.abs(number) < float("inf"), False).otherwise(weight.rlike(NON_FINITE_PATTERN)).alias("non_finite_text"),
    )


def outcome_of(prefix: str = "") -> Column:
    """Outcome from the columns produced by :func:`line_tests` (optionally prefixed)."""

    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    ids_ok = (c("nf") >= 3) & c("src").isNotNull() & c("dst").isNotNull()
    w = c("weight")
    weight_ok = w.isNotNull() & ~F.isnan(w) & (F.abs(w) != F.lit(float("inf")))
    return (
        F.when(c("comment"), F.lit(COMMENT))
        .when(c("blank"), F.lit(BLANK))
        .when(ids_ok & weight_ok, F.lit(PARSED))
        .when(ids_ok & c("non_finite_text"), F.lit(NON_FINITE))
        .otherwise(F.lit(MALFORMED))
    )
