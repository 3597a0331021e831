"""Column expressions for reviews: date and rating validation, split assignment, and prediction capping and error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1
MAX_STARS = 5
VALIDATION_YEAR = 2015
SPLITS = ("train", "val", "test")


def parse_review_date(column: str = "review_date") -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    text = F.col(column)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def has_valid_stars() -> Column:
    """Return whether `stars` is within the rating scale, or false if it is null."""
    return F.coalesce(F.col("stars").between(MIN_STARS, MAX_STARS), F.lit(False))


def year_split(year: Column) -> Column:
    """Return `train` before the validation year, `val` during it and `test` after it, or null for a null year."""
    return F.get(F.lit(list(SPLITS)), F.signum(year - VALIDATION_YEAR).cast("int") + 1)


def time_split(date: Column) -> Column:
    """Return the train/val/test split for a date."""
    return year_split(F.year(date))


def split_or_reject_reason() -> Column:
    """Return a raw review's split, or its rejection reason (`bad_date` or `bad_stars`) if it is invalid."""
    date = parse_review_date()
    return (
        F.when(date.isNull(), "bad_date")
        .when(has_valid_stars(), time_split(date))
        .otherwise("bad_stars")
    )


def cap_prediction(prediction: Column) -> Column:
    """Cap a predicted rating at `MAX_STARS`. No lower bound is applied."""
    return F.least(prediction, F.lit(float(MAX_STARS)))


def relative_error(estimate: str, actual: str = "stars_review") -> Column:
    """Return the absolute error of an estimate as a fraction of the actual rating."""
    return F.abs(F.col(estimate) - F.col(actual)) / F.col(actual)
