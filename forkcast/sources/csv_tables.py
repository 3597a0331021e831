"""Read input tables delivered as plain CSV files, for one-time conversion to Parquet."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.sources.csv_exports import CHARSETS, decode, split_fields
from forkcast.sources.csv_ranges import CsvFormatError, read_records
from forkcast.sources.inputs import require_columns
from forkcast.sources.schemas import TABLE_SCHEMAS

LINEAGE_COLUMNS = ("source_file", "record_no")
# Placeholder column name for record-level errors.
WHOLE_RECORD = "*"


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    charset: str = "UTF-8",
    columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read the CSV files at `path` with the schema of an input table. Values that fail to cast become null.

    Each file is read in parallel, regardless of size. Columns are matched by header name, and extra ones are ignored.
    `columns` supplies expressions for renamed or derived columns; `loaded_at` defaults to the file's modification
    time. All files must have the same header, otherwise `CsvFormatError` is raised.
    """
    return read_traced_table(spark, path, table, charset, columns).select(
        *TABLE_SCHEMAS[table]
    )


def read_traced_table(
    spark: SparkSession,
    path: str,
    table: str,
    charset: str = "UTF-8",
    columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `read_csv_table`, but add the lineage columns `source_file` and `record_no` (1-based), plus `misfits`.

    `misfits` maps each column that failed to cast to its original text. A record with the wrong field count or an
    unclosed quote is parsed as far as possible, and its error is reported under the WHOLE_RECORD key.
    """
    if charset not in CHARSETS:
        raise ValueError(
            f"Unknown character set {charset!r}; choose from {', '.join(CHARSETS)}"
        )
    records = read_records(spark, path)
    fields = split_fields(decode(F.col("record"), F.lit(charset))).alias("fields")
    header = _parse_header(records.headers.select(fields), path)
    error = F.when(F.col("is_cut_off"), "unclosed_quote").when(
        F.size("fields") != len(header), "wrong_field_count"
    )
    raw_df = records.rows.select("*", fields).select(
        *(
            F.get("fields", header.index(name)).alias(name)
            for name in dict.fromkeys(filter(None, header))
        ),
        *([] if "loaded_at" in header else [F.col("written_at").alias("loaded_at")]),
        F.struct(
            F.col("file").alias("source_file"), "record_no", error.alias("fault")
        ).alias("_source"),
    )
    mapped_df = raw_df.withColumns(dict(columns or {}))
    require_columns(mapped_df, table, path)

    typed_cols = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in TABLE_SCHEMAS[table].items()
    }
    errors = {
        name: F.when(value.isNull(), F.col(name).cast("string"))
        for name, value in typed_cols.items()
    }
    errors[WHOLE_RECORD] = F.col("_source.fault")
    error_map = F.map_filter(
        F.map_from_arrays(F.lit(list(errors)), F.array(*errors.values())),
        lambda _, x: x.isNotNull(),
    )
    return mapped_df.select(
        *(value.alias(name) for name, value in typed_cols.items()),
        *(f"_source.{name}" for name in LINEAGE_COLUMNS),
        error_map.alias("misfits"),
    )


def count_invalid_values(df: DataFrame, table: str) -> DataFrame:
    """Count the invalid values per `column_name` in the output of `read_traced_table`.

    Returns the count (`n_misfits`) and the first occurrence (`first_record_no` and `first_text`).
    """
    errors = df.select(
        *LINEAGE_COLUMNS, F.explode("misfits").alias("column_name", "text")
    )
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit([*TABLE_SCHEMAS[table], WHOLE_RECORD])).alias("column_name")
    )
    first = F.min(F.when(F.isnotnull("text"), F.struct(*LINEAGE_COLUMNS, "text")))
    by_column = all_columns.unionByName(errors, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.count("text").alias("n_misfits"),
        first.record_no.alias("first_record_no"),
        first.text.alias("first_text"),
    )


def deduplicate_records(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per `key`, ordered by the lineage columns. Rows with a null key are dropped."""
    first = F.min_by(F.struct(*df.columns), F.struct(*LINEAGE_COLUMNS)).alias("first")
    return df.filter(F.isnotnull(key)).groupBy(key).agg(first).select("first.*")


def _parse_header(headers: DataFrame, path: str) -> list[str | None]:
    """Return the lowercased column names, or an empty list if all files are empty."""
    variants = [
        names
        for [names] in headers.selectExpr("transform(fields, name -> lower(name))")
        .distinct()
        .take(2)
    ]
    if len(variants) > 1:
        raise CsvFormatError(
            f"The files at {path} have different headers, such as {variants[0]} and {variants[1]}"
        )
    return variants[0] if variants else []
