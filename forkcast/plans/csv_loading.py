"""Load the site's three CSV dumps into the input directory read by all other jobs, or directly into split files.

Each dump may be a single file of any size or a directory of files. If a column is missing, the job fails before writing
any output. Both jobs report `misfit_values`: the number of values per column that failed to cast and became null.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import splits
from forkcast.operators.joins import union_all
from forkcast.operators.splits import CITIES
from forkcast.plans.preparation import write_split_files
from forkcast.session import run_concurrently
from forkcast.sources.buckets import write_bucketed
from forkcast.sources.csv_tables import (
    LINEAGE_COLUMNS,
    count_invalid_values,
    deduplicate_records,
    read_traced_table,
)
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs
from forkcast.sources.scratch import materialise_table

DUMPS = ("businesses", "reviewers", "reviews")


def load_csv_files(
    spark: SparkSession,
    business_path: str,
    user_path: str,
    review_path: str,
    charset: str,
    output_dir: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load business, user and review CSV files into typed tables and return per-column statistics.

    `output_dir` becomes an input directory with `businesses`, `reviewers` and `reviews`, which must not already exist.
    No rows are dropped, and each row also includes `source_file`, `record_no` and `misfits`.
    If `n_buckets` is set, reviews are bucketed by id so downstream jobs can fetch review text without shuffling it.
    """
    tables = _read_dumps(spark, [business_path, user_path, review_path], charset)

    def write_table(name: str) -> DataFrame:
        path = Inputs(spark, output_dir).path(name)
        if n_buckets and name == "reviews":
            write_bucketed(tables[name], path, "review_id", n_buckets)
        else:
            tables[name].write.parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    def profile_table(name: str) -> DataFrame:
        df = Inputs(spark, output_dir).read(name).drop("loaded_at")
        stats = df.agg(
            F.array(*(_column_stats(*column) for column in df.dtypes)).alias("figures")
        )
        return stats.select(F.lit(name).alias("table_name"), F.inline("figures"))

    _report_invalid_values(
        Outputs(spark, output_dir),
        run_concurrently(
            spark, (functools.partial(write_table, name) for name in DUMPS)
        ),
    )
    return union_all(map(profile_table, DUMPS))


def split_csv_files(
    spark: SparkSession,
    business_path: str,
    user_path: str,
    review_path: str,
    charset: str,
    output_dir: str,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Write per-city split files from business, user and review CSV files, and return the rows read back from them.

    Records are deduplicated by id, keeping the first occurrence; each review retains that record's `record_no`.
    Writes `split_files`, partitioned by city and split, and also reports `city_businesses`.
    """
    outputs = Outputs(spark, output_dir)
    tables = _read_dumps(spark, [business_path, user_path, review_path], charset)
    materialised = run_concurrently(
        spark, (functools.partial(materialise_table, tables[name]) for name in DUMPS)
    )
    businesses, reviewers, reviews = materialised
    businesses = deduplicate_records(
        businesses.select("business_id", "city", "categories", *LINEAGE_COLUMNS),
        "business_id",
    )
    city_counts = (
        businesses.groupBy("city")
        .agg(F.expr("count(*) AS n_businesses"))
        .orderBy(F.desc("n_businesses"))
    )

    def write_splits() -> DataFrame:
        # Deduplicate without the text column, then fetch the text only for the selected records.
        deduplicated = materialise_table(
            deduplicate_records(reviews.drop("text", "misfits"), "review_id")
        )
        active_reviews = splits.filter_active_user_reviews(
            deduplicated, businesses, reviewers, cities
        )
        with_lineage = active_reviews.join(
            deduplicated.select("review_id", *LINEAGE_COLUMNS), "review_id"
        )
        return write_split_files(
            outputs,
            splits.build_city_splits(with_lineage, reviews, LINEAGE_COLUMNS).drop(
                "source_file"
            ),
        )

    report_tasks = [
        lambda: _report_invalid_values(outputs, materialised),
        lambda: outputs.report("city_businesses", city_counts),
    ]
    return run_concurrently(spark, [write_splits, *report_tasks])[0]


def _read_dumps(
    spark: SparkSession, paths: Sequence[str], charset: str
) -> Mapping[str, DataFrame]:
    read_tasks = (
        functools.partial(read_traced_table, spark, path, name, charset)
        for name, path in zip(DUMPS, paths)
    )
    return dict(zip(DUMPS, run_concurrently(spark, read_tasks)))


def _report_invalid_values(outputs: Outputs, tables: Sequence[DataFrame]) -> None:
    counts = (
        count_invalid_values(df, name).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in zip(DUMPS, tables)
    )
    outputs.report("misfit_values", union_all(counts))


def _column_stats(name: str, dtype: str) -> Column:
    """Build a struct of aggregates: counts for any column, character counts for strings, finite min/max for numbers."""
    column = F.col(name)
    n_chars = n_non_ascii = F.lit(None).cast("long")
    min_value = max_value = F.lit(None).cast("double")
    if dtype == "string":
        n_chars = F.zeroifnull(F.sum(F.length(column)))
        n_non_ascii = F.zeroifnull(F.sum(F.regexp_count(column, F.lit(r"[\x80-\xFF]"))))
    else:
        finite_value = F.when(
            F.abs(column.cast("double")) < float("inf"), column.cast("double")
        )
        min_value = F.min(finite_value)
        max_value = F.max(finite_value)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(column.isNull()).alias("n_null"),
        F.count_distinct(column).alias("n_distinct"),
        n_chars.alias("n_chars"),
        n_non_ascii.alias("n_non_ascii"),
        min_value.alias("lowest"),
        max_value.alias("highest"),
    )
