"""Flags and labels derived from a business's category list. Terms match as case-sensitive substrings."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

RESTAURANT_TERM = "Restaurants"

# Category terms that define each ground-truth label.
BEER_TERMS = ("Wineries", "Wine & Spirits", "Pubs", "Gastropubs", "Bars", "Beer")
LABEL_TERMS = {
    "pizza_italian": ("Pizza", "Italian"),
    "beverage": (*BEER_TERMS, "Tea Rooms", "Coffee & Tea", "Bubble Tea", "Cafes"),
    "beer": BEER_TERMS,
    "sweet": (
        "Waffles",
        "Ice Cream & Frozen Yogurt",
        "Gelato",
        "Desserts",
        "Creperies",
    ),
    "show": (
        "Wedding Planning",
        "Venues & Event Spaces",
        "Event Planning & Services",
        "Arts & Entertainment",
    ),
}
LABELS = tuple(LABEL_TERMS)


def is_restaurant() -> Column:
    """Return whether `categories` contains the restaurant term, or null if `categories` is null."""
    return F.col("categories").contains(RESTAURANT_TERM)


def has_label(label: str) -> Column:
    """Return 1 if `categories` contains any of the label's terms, otherwise 0."""
    if label not in LABEL_TERMS:
        raise ValueError(f"Unknown label {label!r}; choose from {', '.join(LABELS)}")
    matches = functools.reduce(
        operator.or_,
        (F.col("categories").contains(term) for term in LABEL_TERMS[label]),
    )
    return F.when(matches, 1).otherwise(0)


def label_columns(labels: Iterable[str] = LABELS) -> list[Column]:
    """Return an `is_<label>` indicator column for each label."""
    return [has_label(label).alias(f"is_{label}") for label in labels]


def lookup_label_value(labels: Iterable[str] = LABELS) -> Column:
    """Return the `is_<label>` value matching each row's `label` column, or null for labels not in `labels`."""
    cases = " ".join(f"WHEN '{label}' THEN is_{label}" for label in labels)
    return F.expr(f"CASE label {cases} END")
