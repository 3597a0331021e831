"""Model selection: tune each recommender on the validation year before evaluating it on the test years."""

import functools
import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.reviews import relative_error
from forkcast.operators import als, sampling
from forkcast.operators.als import AlsSettings
from forkcast.operators.joins import union_all
from forkcast.operators.neighbours import Neighbourhoods
from forkcast.operators.splits import filter_train_rows
from forkcast.plans.factorisation import BASIC_SETTINGS, CHOSEN_SETTINGS, TRIAL_SETTINGS
from forkcast.plans.recommenders import PARAGRAPH_RECOMMENDERS, RECOMMENDERS, RULES
from forkcast.plans.shared import load_splits
from forkcast.plans.tuning import TUNING_CITY
from forkcast.session import run_concurrently
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs
from forkcast.sources.scratch import materialise_table, create_shuffle_cleanup_session

PREDICTION_COLUMNS = ("review_id", "city", "stars_review", "baseline", "prediction")
REPORT_SCHEMA = (
    "model string, rule string, vector_size int, window_size int, n_val bigint, n_test bigint, "
    "val_error double, is_best boolean, test_error double, baseline_error double"
)


class _Setting(NamedTuple):
    model: str
    rule: str
    vector_size: int
    window_size: int


class _Candidate(NamedTuple):
    setting: _Setting
    fitted: DataFrame
    predict: Callable[[Neighbourhoods, DataFrame], DataFrame]

    def write_predictions(
        self, outputs: Outputs, split: str, neighbourhoods: Neighbourhoods
    ) -> DataFrame:
        name = f"{split}_predictions/{'-'.join(map(str, self.setting))}"
        return outputs.write(
            name, self.predict(neighbourhoods, self.fitted).select(*PREDICTION_COLUMNS)
        )

    def error(self, predictions: DataFrame, pred_col: str = "prediction") -> float:
        """Return the mean relative error or, for ALS, the square root of the mean absolute error, as in `tune_als`."""
        root_mae = F.sqrt(F.avg(F.abs(F.col(pred_col) - F.col("stars_review"))))
        return predictions.agg(
            root_mae if self.setting.model == "als" else F.avg(relative_error(pred_col))
        ).first()[0]


def tune_and_test_recommenders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = TUNING_CITY,
    models: Sequence[str] = (*RECOMMENDERS, "als"),
    rules: Sequence[str] = RULES,
    vector_sizes: Sequence[int] = (50, 100, 150),
    window_sizes: Sequence[int] = (10, 50, 100),
    als_settings: Sequence[AlsSettings] = (
        BASIC_SETTINGS,
        TRIAL_SETTINGS,
        CHOSEN_SETTINGS,
    ),
    splits_dir: str | None = None,
) -> DataFrame:
    """Select each model's hyperparameters and rule by validation error, and report the best candidates' test error.

    Writes `val_predictions/<setting>` for every candidate; `chosen/<model>`, the best setting with its vectors or
    factors; `test_predictions/<setting>`; and the reports `candidates` and `sample_errors`. Ties go to the first
    candidate listed. Returns no rows if the city has no validation rows or no test rows to predict. `models` also
    accepts `text_paragraph` and `category_paragraph`.
    """
    cleanup_session = create_shuffle_cleanup_session(spark)
    inputs = Inputs(cleanup_session, data_dir)
    outputs = Outputs(cleanup_session, output_dir)

    def parallel_map[T, R](action: Callable[[T], R], items: Iterable[T]) -> list[R]:
        return run_concurrently(
            spark, (functools.partial(action, item) for item in items)
        )

    splits_df = materialise_table(load_splits(inputs, [city], splits_dir))
    val, test = parallel_map(
        lambda split: Neighbourhoods.of_splits(splits_df, [split]), ["val", "test"]
    )
    row_counts = val.rows.count(), test.rows.count()
    if not all(row_counts):
        return spark.createDataFrame([], REPORT_SCHEMA)

    def fit_candidates(model: str) -> list[_Candidate]:
        if model == "als":
            return _fit_als_candidates(splits_df, als_settings)
        return _fit_neighbour_candidates(
            inputs, splits_df, model, rules, vector_sizes, window_sizes
        )

    candidates = list(itertools.chain(*parallel_map(fit_candidates, models)))
    val_errors = parallel_map(
        lambda c: c.error(c.write_predictions(outputs, "val", val)), candidates
    )
    sampled_ids = materialise_table(
        sampling.resample(test.rows.select("city", "review_id"), sampling.Resampling())
    )
    test_results = [(False, None)] * len(candidates)

    def evaluate_best_candidate(model: str) -> tuple[float, DataFrame]:
        _, best_index = min(
            (val_errors[i], i)
            for i, c in enumerate(candidates)
            if c.setting.model == model
        )
        best = candidates[best_index]
        setting_columns = {
            name: F.lit(value) for name, value in best.setting._asdict().items()
        }
        outputs.write(f"chosen/{model}", best.fitted.withColumns(setting_columns))
        predictions = best.write_predictions(outputs, "test", test)
        test_results[best_index], errors = (
            True,
            best.error(predictions),
        ), sampling.row_errors(predictions)
        sample_errors = sampling.sample_errors(
            errors, sampled_ids.join(errors, ["city", "review_id"])
        )
        return best.error(predictions, "baseline"), sample_errors.withColumns(
            setting_columns
        )

    baseline_errors, sample_errors = zip(*parallel_map(evaluate_best_candidate, models))
    outputs.report("sample_errors", union_all(sample_errors))
    report_rows = [
        (
            *c.setting,
            *row_counts,
            val_error,
            *test_result,
            baseline_errors[models.index(c.setting.model)],
        )
        for c, val_error, test_result in zip(candidates, val_errors, test_results)
    ]
    return Outputs(spark, outputs.path).report(
        "candidates", spark.createDataFrame(report_rows, REPORT_SCHEMA)
    )


def _fit_neighbour_candidates(
    inputs: Inputs,
    splits_df: DataFrame,
    model: str,
    rules: Sequence[str],
    vector_sizes: Sequence[int],
    window_sizes: Sequence[int],
) -> list[_Candidate]:
    """Pack the profiles once, fit all vector and window sizes together, and reuse the vectors across rules."""
    recommender = (RECOMMENDERS | PARAGRAPH_RECOMMENDERS)[model]
    packed_profiles = replace(recommender, window_size=max(window_sizes)).pack(
        inputs, splits_df
    )
    size_options = vector_sizes if recommender.vector_size else [0], (
        window_sizes if recommender.window_size else [0]
    )
    size_grid = list(itertools.product(*size_options))
    fitted_vectors = map(
        materialise_table,
        recommender.vectorise_all(packed_profiles, splits_df, size_grid),
    )
    return [
        _Candidate(
            _Setting(model, rule, *sizes),
            vectors,
            replace(recommender, rule=rule).predict,
        )
        for sizes, vectors in zip(size_grid, fitted_vectors)
        for rule in rules
    ]


def _fit_als_candidates(
    splits_df: DataFrame, settings: Sequence[AlsSettings]
) -> list[_Candidate]:
    def predict(neighbourhoods: Neighbourhoods, factors: DataFrame) -> DataFrame:
        return als.predict(neighbourhoods.rows, factors)

    fitted_factors = als.CodedRatings(filter_train_rows(splits_df)).factorise_all(
        settings
    )
    return [
        _Candidate(
            _Setting("als", "none", setting.n_factors, 0),
            materialise_table(fitted_factors[setting]),
            predict,
        )
        for setting in settings
    ]
