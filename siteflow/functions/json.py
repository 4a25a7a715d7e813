"""JSON expressions over variant values: typing, reading `props`, and writing events as JSON."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siteflow.schema import LOG_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Strict JSON without size limits: any nesting depth and any length of strings and numbers.
_JSON = {
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

#: How a JSON number that was read as a double is written.
_DOUBLE_TEXT = r'^"?-?(\d+\.\d+(E-?\d+)?|Infinity)"?$'

#: The next number of a JSON text outside its strings, and all that comes before it since the last one.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_object(text: Column | str) -> Column:
    """The variant of a JSON object text, or null when the text is not exactly one JSON object.

    Spark's parser reads one value and ignores what follows. So the text is parsed as the first of two items,
    the second being a mark made up for this expression: text after the value shifts or hides the mark. Of a
    repeated key the last value counts, for which the session is set to allow repeated keys.
    """
    t = _col(text)
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = uuid4().hex
    listed = F.from_json(F.concat(F.lit("["), t, F.lit(f',"{mark}"]')), "variant", _JSON)
    starts = F.ltrim(t, F.lit(" \t\r\n")).startswith("{")
    return F.when(starts & (F.try_variant_get(listed, "$[1]", "string") == F.lit(mark)), F.try_variant_get(listed, "$[0]", "variant"))


def with_object(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Add column `name`: the variant of `text` when it is exactly one JSON object, else null.

    The text is parsed once into its own column; later expressions read that column, so Catalyst
    keeps the parse from being repeated in every field that uses it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(name, parse_object(text))


def sent_json(text: Column | str, field: str, value: Column) -> Column:
    """JSON text of field `field` of the object `text`, whose variant is `value`; null for JSON null or no field.

    Objects and lists are copied from the text, which keeps long integers and repeated keys.
    """
    copied = F.from_json(_col(text), f"`{field}` STRING", _JSON).getField(field)
    nested = kind_of(value).isin("object", "array")
    return F.when(nested, F.coalesce(copied, F.to_json(value))).otherwise(variant_json(value))


def with_sent_fields(df: DataFrame, text: str, fields: list[str], name: str, where: Column) -> DataFrame:
    """Add column `name`: a struct of top-level fields of the JSON object in column `text`, as text.

    Strings come as they are and other values as JSON text; numbers are written just as they were sent. JSON
    null and absent fields are null, and so is the struct of rows not in `where`. Spark reads a number with a
    fraction or an exponent as a double, so the few rows with such a field are read again as strings.
    """
    schema = StructType([StructField(f, StringType()) for f in fields])
    read = df.withColumn(name, F.when(where, F.from_json(_col(text), schema, _JSON)))
    is_double = {f: F.coalesce(F.col(name).getField(f).rlike(_DOUBLE_TEXT), F.lit(False)) for f in fields}
    quoted = F.regexp_replace(_col(text), _NEXT_NUMBER, '$1"$2"')
    again = F.when(reduce(Column.__or__, is_double.values()), F.from_json(quoted, schema, _JSON))
    exact = read.withColumn("_exact", again)
    values = [F.when(is_double[f], F.col("_exact").getField(f)).otherwise(F.col(name).getField(f)).alias(f) for f in fields]
    return exact.withColumn(name, F.struct(*values)).drop("_exact")


def with_field_kinds(df: DataFrame, obj: str, fields: list[str], prefix: str = "_kind_") -> DataFrame:
    """Add one column per field with its JSON kind (see `kind_of`), computed once per row."""
    return df.withColumns({f"{prefix}{c}": kind_of(variant_field(F.col(obj), c)) for c in fields})


def variant_field(obj: Column, name: str) -> Column:
    """A top-level field of a variant object as a variant; null when the field is absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def kind_of(value: Column) -> Column:
    """'absent' for a missing field, 'null' for JSON null, else 'string', 'object', 'array' or a type name."""
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), F.lit("object"))
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), F.lit("array"))
        .otherwise(F.lower(F.schema_of_variant(value)))
    )


def variant_json(value: Column) -> Column:
    """JSON text of a value; null for JSON null or an absent value."""
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def prop(props: Column | str, path: str, data_type: str = "string") -> Column:
    """A typed value read from `props` JSON text at a path such as '$.q'; null when absent or mistyped."""
    return F.try_variant_get(F.try_parse_json(_col(props)), path, data_type)


def json_value_text(text: Column | str) -> Column:
    """Text to embed as a JSON value on one line: an object's own text (key order and number forms kept), the
    compact form of any other JSON value, or 'null' for null or text that is not JSON.

    Line ends in an object's text can only be white space between its parts, so they become blanks."""
    t = _col(text)
    as_object = parse_object(t)
    other = F.try_parse_json(t)
    return F.when(as_object.isNotNull(), F.trim(F.translate(t, "\r\n", "  "))).when(other.isNotNull(), F.to_json(other)).otherwise(F.lit("null"))


def encode_event(columns: list[str] | None = None) -> Column:
    """One event as JSON text: every field present, nulls written as null, `props` as a nested object.

    `props` is spliced in as the JSON text it holds, so its keys keep their order and values their form.
    """
    names = [c for c in (columns or LOG_COLUMNS) if c != "props"]
    head = F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})
    if "props" not in (columns or LOG_COLUMNS):
        return head
    open_head = F.regexp_replace(head, r"\}$", "")
    return F.concat(open_head, F.lit(',"props":'), json_value_text("props"), F.lit("}"))


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a string; null stays null."""
    return F.encode(_col(text), "UTF-8")


def utf8_text(data: Column | str) -> Column:
    """The text of UTF-8 bytes, or null when the bytes are null or not valid UTF-8."""
    return F.try_validate_utf8(_col(data).cast("string"))
