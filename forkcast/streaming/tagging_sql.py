"""DuckDB reference SQL for the output of the tagging stream once all input has been processed."""

from forkcast.plans.classifiers_sql import TRAINING_CTES
from forkcast.plans.shared_sql import query

STREAM_REVIEW_TAGGING = query(
    *TRAINING_CTES, "SELECT label, review_id, log_odds, predicted FROM drinks_and_pizza"
)
