"""Read JSON Lines logs that have no declared schema and may contain malformed records."""

from collections.abc import Collection
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get_json_object,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from runsieve.functions.numeric import finite_or_null
from runsieve.functions.parsing import parse_field
from runsieve.sources.catalog import create_external_table, qualified_name, sql_literal

_JSON_OBJECT_PATTERN = r'(?s)\A\s*\{\s*(?:".*)?\}\s*\z'

_CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Disable the non-standard JSON syntax that Spark accepts by default.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_EVALUATION_FIELDS = {
    "eval_id": "bigint",
    "model_name": "string",
    "run_id": "string",
    "evaluated_at": "string",
    "metrics.accuracy": "double",
    "metrics.loss": "double",
    "metrics.latency_ms": "double",
    "tag_list": "array<string>",
    "sample_count": "bigint",
}


def register_inferred_json(
    spark: SparkSession, database: str, name: str, folder: str
) -> DataFrame:
    """Register a folder as the view ``name``, inferring the schema from all its lines.

    The files back the external table ``<name>_lines``, and the view keeps the lines that are
    exactly one JSON object. Spark's JSON source would also accept arrays and objects with trailing
    text, such as two concatenated log lines. When keys differ only in case, the lowercase one keeps
    its name and the others get a numeric suffix.
    """
    lines_table = qualified_name(database, f"{name}_lines")
    view = qualified_name(database, name)
    create_external_table(spark, lines_table, folder, "text", "raw_line string")
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    schema = (
        case_sensitive_spark.read.options(**_STRICT_JSON_OPTIONS)
        .json(folder)
        .drop(_CORRUPT_RECORD_COLUMN)
        .schema
    )

    options = f"map({', '.join(map(sql_literal, chain.from_iterable(_STRICT_JSON_OPTIONS.items())))})"
    parse_expr = f"from_json(raw_line, {sql_literal(schema.json())}, {options})"
    rename_expr = f"CAST({parse_expr} AS STRUCT<{_with_distinct_names(schema, {'raw_line'}).toDDL()}>)"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT raw_line {f", inline(array({rename_expr}))" if schema.fields else ""}
        FROM {lines_table}
        WHERE raw_line RLIKE {sql_literal(_JSON_OBJECT_PATTERN)}
          AND json_array_length(concat('[', raw_line, ']')) = 1
          AND from_json(raw_line, '{_CORRUPT_RECORD_COLUMN} string', {options}).{_CORRUPT_RECORD_COLUMN} IS NULL
        """)
    return spark.table(view)


def _with_distinct_names(dtype: DataType, reserved: Collection[str] = ()) -> DataType:
    """Recursively rename struct fields so that they are unique in a case-insensitive session."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_distinct_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    existing = {name.lower() for name in dtype.names}
    used = set(reserved)
    renames = {}
    for name in sorted(dtype.names, key=lambda name: name != name.lower()):
        suffixed = (f"{name}_{suffix}" for suffix in count(2))
        candidates = chain(
            [name], (alias for alias in suffixed if alias.lower() not in existing)
        )
        renames[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used
        )
        used.add(renames[name].lower())
    return StructType(
        [StructField(renames[f.name], _with_distinct_names(f.dataType)) for f in dtype]
    )


def _resolve_field(schema: StructType, path: str) -> tuple[Column, DataType]:
    value, dtype = None, schema
    for name in path.split("."):
        if isinstance(dtype, StructType) and name in dtype.names:
            value = col(name) if value is None else value[name]
            dtype = dtype[name].dataType
        elif isinstance(dtype, StringType):
            # A field that is an object in only some records is inferred as a raw JSON string.
            value = get_json_object(value, f"$.{name}")
        else:
            return lit(None).cast("string"), StringType()
    return value, dtype


def typed_field(df: DataFrame, path: str, target_type: str) -> Column:
    """Cast a possibly nested field to ``string``, ``bigint``, ``double`` or ``array<string>``.

    A single mistyped value changes a field's inferred type, and a field absent from every record
    is missing from the schema. In both cases, only missing or incompatible values become null.
    """
    value, dtype = _resolve_field(df.schema, path)
    if dtype.simpleString() == target_type:
        return finite_or_null(value) if target_type == "double" else value
    text = (
        to_json(value)
        if isinstance(dtype, StructType | ArrayType)
        else value.cast("string")
    )
    if target_type == "string":
        return text
    if target_type == "array<string>":
        return from_json(text, target_type)
    number = (
        value.cast("double")
        if isinstance(dtype, NumericType)
        else parse_field(text, "double")
    )
    if target_type == "double":
        return number
    return when(
        number % 1 == 0,
        coalesce(text.try_cast(target_type), number.try_cast(target_type)),
    )


def evaluation_fields(df: DataFrame) -> DataFrame:
    """Flatten the evaluation log fields that analyses use and cast them to their expected types."""
    return df.select(
        *[
            typed_field(df, path, dtype).alias(path.rpartition(".")[2])
            for path, dtype in _EVALUATION_FIELDS.items()
        ]
    )
