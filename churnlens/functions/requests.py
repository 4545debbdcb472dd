"""Validation of scoring-request bodies as column expressions.

A request body must be one JSON object holding the 11 feature fields.  Keys
match exactly (case included) and unknown keys are ignored.  The body is
parsed once into Spark's VARIANT type, which keeps each value's JSON type,
so a boolean, a number and numeric text can be told apart without a Python
UDF:

* of a repeated key the last value counts;
* integer fields take a whole number within 64 bits, given as a JSON number
  or as numeric text (``35``, ``35.0``, ``"35"``, ``"35.0"``), or a boolean
  as 1 or 0;
* ``total_amount_paid`` and ``total_secs_played`` take any number or numeric
  text;
* an absent or null field is NULL, which is an error only for the required
  ``is_male`` and ``is_female``.

``status`` is ``invalid`` when the body is not an object or any field has an
error, else ``incomplete`` when some field is NULL, else ``ok``.  Ranges are
not checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import FEATURE_COLUMNS

# Request fields typed as floating point; all others are integers.
FLOAT_FIELDS = ("total_amount_paid", "total_secs_played")
# Fields a request must carry.
REQUIRED_FIELDS = ("is_male", "is_female")
REQUEST_FIELDS = list(FEATURE_COLUMNS)

BODY_ERROR = "body: not a JSON object"

# Numbers as JSON or plain text write them; "12d", "0x1p3" and "NaN" are none.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INT_MIN = "-9223372036854775808"
_INT_MAX = "9223372036854775807"
# Kinds reported by schema_of_variant that hold a JSON number or text.
_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE", "STRING")


def error_message(field: str) -> str:
    """Error text for a rejected value of ``field``."""
    return f"{field}: not a number" if field in FLOAT_FIELDS else f"{field}: not an integer"


def missing_message(field: str) -> str:
    """Error text for an absent or null required field."""
    return f"{field}: missing"


def parse_body(body: str | Column = "body") -> Column:
    """The body as VARIANT, NULL when it is not exactly one JSON value.

    The parser ignores what follows a value.  Text after the body breaks it
    inside an object, and a second value shows as a second array element.
    """
    text = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    alone = inside.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def body_is_object(parsed: Column) -> Column:
    """True when the parsed body is one JSON object (never NULL)."""
    return F.coalesce(F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT")), F.lit(False))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


_NUMERIC_KINDS = "^(" + "|".join(_NUMERIC_PREFIXES) + ")"


def _is_numeric_kind(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_NUMERIC_KINDS), F.lit(False))


def number_text(value: Column) -> Column:
    """The text of a present value if it is a number or numeric text, else NULL."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(_is_numeric_kind(F.schema_of_variant(value)) & text.rlike(_NUMBER), text)


def whole_number(text: Column) -> Column:
    """Numeric text as a whole number within 64 bits, else NULL."""
    # The decimal type rounds tiny fractions away, so wholeness is read from the text.
    double = text.try_cast("double")
    whole = F.when(text.rlike("[eE]"), double == F.floor(double)).otherwise(~text.rlike(r"\.\d*[1-9]"))
    dec = F.when(whole, text.try_cast("decimal(38,18)"))
    lo = F.lit(_INT_MIN).cast("decimal(38,0)")
    hi = F.lit(_INT_MAX).cast("decimal(38,0)")
    return F.when((dec == F.floor(dec)) & dec.between(lo, hi), dec.cast("bigint"))


def truth_number(value: Column) -> Column:
    """A boolean value as 1 or 0, else NULL."""
    return F.when(F.schema_of_variant(value) == F.lit("BOOLEAN"), F.try_variant_get(value, "$", "boolean").cast("bigint"))


def validate_requests(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Typed fields, ``status`` and ``errors`` of each request body, one row per input row.

    The fields go through the checks as arrays, one for whole and one for
    floating-point numbers: each check is an expression of its own that is
    built once and runs for every field.  Written out for 11 fields, the
    generated code would be too large to compile.  The work is staged in
    projections that refer to the previous stage's columns by name, so the
    body is parsed once per row.  Output columns: ``keep``, the 11 fields,
    ``_missing_<field>`` and ``_rejected_<field>`` flags, ``_body``,
    ``_is_object``, ``status`` and ``errors``.
    """
    keep = list(keep or [])
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.select(*keep, F.col(body).alias("_body"), parse_body(F.col(body)).alias("_v"))
    parsed = parsed.withColumn("_is_object", body_is_object(F.col("_v")))
    is_obj = F.col("_is_object")
    names = {"_whole": [f for f in REQUEST_FIELDS if f not in FLOAT_FIELDS], "_float": list(FLOAT_FIELDS)}

    def raw(fields: list[str]) -> Column:
        return F.array(*[F.when(is_obj, F.try_variant_get("_v", f"$.{f}", "variant")) for f in fields])

    looked_up = parsed.select(*keep, "_body", "_is_object", *[raw(fields).alias(kind) for kind, fields in names.items()])

    def read(value: Column, number: Column) -> Column:
        absent = value.isNull() | (F.schema_of_variant(value) == F.lit("VOID"))
        return F.struct(absent.alias("absent"), number.alias("value"))

    valued = looked_up.select(
        *keep, "_body", "_is_object",
        F.transform("_whole", lambda v: read(v, F.coalesce(truth_number(v), whole_number(number_text(v))))).alias("_whole"),
        F.transform("_float", lambda v: read(v, number_text(v).try_cast("double"))).alias("_float"),
    )
    place = {f: F.get(kind, F.lit(i)) for kind, fields in names.items() for i, f in enumerate(fields)}
    flagged = valued.select(
        *keep, "_body", "_is_object",
        *[place[f]["value"].alias(f) for f in REQUEST_FIELDS],
        *[(is_obj & place[f]["absent"]).alias(f"_missing_{f}") for f in REQUEST_FIELDS],
        *[(is_obj & ~place[f]["absent"] & place[f]["value"].isNull()).alias(f"_rejected_{f}") for f in REQUEST_FIELDS],
    )
    errors = [F.when(~is_obj, F.lit(BODY_ERROR))]
    for f in REQUEST_FIELDS:
        if f in REQUIRED_FIELDS:
            errors.append(F.when(F.col(f"_missing_{f}"), F.lit(missing_message(f))))
        errors.append(F.when(F.col(f"_rejected_{f}"), F.lit(error_message(f))))
    with_errors = flagged.withColumn("errors", F.array_compact(F.array(*errors)))
    status = (
        F.when(F.size("errors") > 0, F.lit("invalid"))
        .when(_any([F.col(f"_missing_{f}") for f in REQUEST_FIELDS]), F.lit("incomplete"))
        .otherwise(F.lit("ok"))
    )
    return with_errors.withColumn("status", status)
