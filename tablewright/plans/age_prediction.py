"""Shellfish age prediction jobs that train on a labelled CSV and score an unlabelled one.

Each job evaluates on a holdout fraction of the valid labelled rows and writes predictions for the unlabelled rows to
``<output_dir>/predictions`` as CSV with the header ``ID,Age``. Rows with a missing measurement get no prediction.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.values import round_half_even
from tablewright.models.base import Model
from tablewright.models.knn import KnnRegressor
from tablewright.models.mlp import Mlp
from tablewright.models.svr import KERNELS, Svr
from tablewright.operators.encoding import filter_valid_rows
from tablewright.operators.metrics import regression_report
from tablewright.operators.sets import union_tagged
from tablewright.operators.splits import (
    HOLDOUT,
    HOLDOUT_FRACTION,
    SCORED,
    SEED,
    TRAIN,
    holdout_split,
    filter_by_role,
)
from tablewright.plans.age_features import (
    BASIC_FEATURES,
    EXTENDED_FEATURES,
    specimen_features,
)
from tablewright.runtime import materialize, run_concurrently
from tablewright.sources import files, schemas
from tablewright.sources.delimited import read_csv, write_predictions
from tablewright.tuning.cross_validation import RMSE, search
from tablewright.tuning.spaces import Grid, Params, grid_candidates, random_candidates

# Tuned estimators and default hyperparameter grids.
KNN_REGRESSOR = KnnRegressor(k=17, weights="distance", p=2)
POLYNOMIAL_SVR = Svr(
    kernel="poly", degree=5, gamma=0.5, coef0=0.8, c=1.0, epsilon=0.775, tol=0.003
)
GRID_SEARCH_SVR = Svr(degree=5, gamma=0.5, coef0=0.8, epsilon=0.8, tol=0.003)
SVR_GRID = {"kernel": KERNELS, "c": (0.8, 1.2)}
MLP_REGRESSOR = Mlp(
    hidden_layers=(64, 128, 64), activation="tanh", max_epochs=10_000, seed=SEED
)
MLP_GRID = {"batch_size": (512, 1024)}


def _read_specimens(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read and materialize a specimen CSV so it is parsed only once.

    Parsing in the same stage as feature extraction generates a method too large for the JVM to compile.
    """
    return materialize(
        read_csv(spark, path, schema, position_column="row_id").select(*schema)
    )


def read_labelled(
    spark: SparkSession,
    path: str,
    share: float,
    features: tuple[str, ...] = BASIC_FEATURES,
) -> DataFrame:
    """Read the valid rows of a labelled CSV and assign their roles and folds."""
    return holdout_split(
        filter_valid_rows(
            specimen_features(
                _read_specimens(spark, path, schemas.AGE_TRAIN_SCHEMA), features
            )
        ),
        share,
    )


def read_train_and_scoring(
    spark: SparkSession,
    train_path: str,
    scoring_path: str,
    share: float,
    features: tuple[str, ...],
) -> tuple[DataFrame, DataFrame]:
    """Return the result of ``read_labelled`` and the features for all rows of the unlabelled CSV."""
    labelled_df, unlabelled_df = run_concurrently(
        spark,
        lambda: read_labelled(spark, train_path, share, features),
        lambda: _read_specimens(spark, scoring_path, schemas.AGE_TEST_SCHEMA),
    )
    return labelled_df, specimen_features(unlabelled_df, features)


@dataclass(frozen=True)
class _Evaluation:
    """Holdout predictions and their RMSE after rounding to whole years."""

    predictions: DataFrame
    rmse: float | None

    @classmethod
    def of(cls, model: Model, labelled_df: DataFrame) -> _Evaluation:
        predictions = materialize(
            model.transform(filter_by_role(labelled_df, HOLDOUT)).select(
                "row_id", "label", "prediction"
            )
        )
        return cls(predictions, regression_report(predictions).first().rmse_rounded)

    def beside(self, scored_df: DataFrame) -> DataFrame:
        return union_tagged(
            {HOLDOUT: self.predictions, SCORED: scored_df}, "role"
        ).select(
            "role",
            "row_id",
            col("prediction").alias("estimate"),
            round_half_even("prediction").alias("predicted_age"),
            lit(self.rmse).cast("double").alias("holdout_rmse"),
        )


def _score(
    model: Model, unlabelled_df: DataFrame, output_dir: str, *, whole_years: bool = True
) -> DataFrame:
    scored_df = materialize(
        model.transform(unlabelled_df).select("row_id", "prediction")
    )
    age = round_half_even("prediction") if whole_years else col("prediction")
    write_predictions(
        scored_df.withColumn("age", age),
        f"{output_dir}/predictions",
        value="age",
        header="Age",
    )
    return scored_df


def _evaluate_and_score(
    model: Model,
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    output_dir: str,
    *,
    whole_years: bool = True,
) -> tuple[_Evaluation, DataFrame]:
    return run_concurrently(
        labelled_df.sparkSession,
        lambda: _Evaluation.of(model, labelled_df),
        lambda: _score(model, unlabelled_df, output_dir, whole_years=whole_years),
    )


def predict_age_by_neighbors(
    spark: SparkSession,
    train_path: str,
    scoring_path: str,
    output_dir: str,
    holdout_share: float = HOLDOUT_FRACTION,
    params: Params | None = None,
) -> DataFrame:
    """Predict age with KNN regression (k=17 by default) and return the holdout and scored rows.

    ``params`` overrides the tuned hyperparameters, for example with those of a sweep's best trial.
    """
    files.require_absent(spark, f"{output_dir}/predictions")
    estimator = replace(KNN_REGRESSOR, **params or {})
    labelled_df, unlabelled_df = read_train_and_scoring(
        spark, train_path, scoring_path, holdout_share, BASIC_FEATURES
    )
    evaluation, scored_df = _evaluate_and_score(
        estimator.fit(filter_by_role(labelled_df, TRAIN)),
        labelled_df,
        unlabelled_df,
        output_dir,
    )
    return evaluation.beside(scored_df)


def predict_age_by_svr(
    spark: SparkSession,
    train_path: str,
    scoring_path: str,
    output_dir: str,
    holdout_share: float = HOLDOUT_FRACTION,
    params: Params | None = None,
) -> DataFrame:
    """Evaluate polynomial support vector regression on the holdout set, then refit on all labelled rows and score.

    ``params`` overrides the tuned hyperparameters, for example with those of a search's best candidate.
    """
    files.require_absent(spark, f"{output_dir}/predictions")
    estimator = replace(POLYNOMIAL_SVR, **params or {})
    labelled_df, unlabelled_df = read_train_and_scoring(
        spark, train_path, scoring_path, holdout_share, BASIC_FEATURES
    )
    model = estimator.fit(filter_by_role(labelled_df, TRAIN))
    evaluation = _Evaluation.of(model, labelled_df)
    return evaluation.beside(
        _score(estimator.refit(model, labelled_df), unlabelled_df, output_dir)
    )


def search_age_svr(
    spark: SparkSession,
    train_path: str,
    scoring_path: str,
    output_dir: str,
    holdout_share: float = HOLDOUT_FRACTION,
    grid: Grid | None = None,
) -> DataFrame:
    """Run a cross-validated SVR grid search, refit the best model and return one row per candidate.

    The grid may list values for any of kernel, degree, gamma, coef0, c, epsilon and tol. The job also writes
    ``fold_scores`` and ``holdout_predictions``.
    """
    files.require_absent(spark, f"{output_dir}/predictions")
    labelled_df, unlabelled_df = read_train_and_scoring(
        spark, train_path, scoring_path, holdout_share, EXTENDED_FEATURES
    )
    result = search(
        GRID_SEARCH_SVR,
        grid_candidates(grid or SVR_GRID),
        filter_by_role(labelled_df, TRAIN),
        RMSE,
    )
    result.fold_table(spark).write.parquet(f"{output_dir}/fold_scores")
    evaluation, _ = _evaluate_and_score(
        result.model, labelled_df, unlabelled_df, output_dir
    )
    evaluation.predictions.write.parquet(f"{output_dir}/holdout_predictions")
    return result.candidate_table(spark, "cv_rmse", holdout_rmse=evaluation.rmse)


def search_age_network(
    spark: SparkSession,
    train_path: str,
    scoring_path: str,
    output_dir: str,
    holdout_share: float = HOLDOUT_FRACTION,
    grid: Grid | None = None,
    candidates: int = 100,
) -> DataFrame:
    """Run a cross-validated MLP random search, refit the best model and predict without rounding.

    Returns the holdout and scored rows with the best hyperparameters as columns. The job also writes ``fold_scores``.
    """
    files.require_absent(spark, f"{output_dir}/predictions")
    labelled_df, unlabelled_df = read_train_and_scoring(
        spark, train_path, scoring_path, holdout_share, EXTENDED_FEATURES
    )
    result = search(
        MLP_REGRESSOR,
        random_candidates(grid or MLP_GRID, candidates, SEED),
        filter_by_role(labelled_df, TRAIN),
        RMSE,
    )
    result.fold_table(spark).write.parquet(f"{output_dir}/fold_scores")
    evaluation, scored_df = _evaluate_and_score(
        result.model, labelled_df, unlabelled_df, output_dir, whole_years=False
    )
    best_params = result.candidates[result.best]
    param_columns = [
        lit(list(value) if isinstance(value, tuple) else value).alias(name)
        for name, value in best_params.items()
    ]
    return evaluation.beside(scored_df).select(
        "role", "row_id", "estimate", *param_columns, "holdout_rmse"
    )
