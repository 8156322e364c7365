"""Hyperparameter tuning for KNN age regression: number of neighbours, weighting, distance metric and scaler.

Each ``*_SQL`` constant is the DuckDB reference query for the function above it; the tests compare their results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from tablewright.models.knn import WEIGHTINGS, KnnRegressor
from tablewright.operators.encoding import filter_valid_rows
from tablewright.operators.metrics import regression_report
from tablewright.operators.scaling import SCALERS
from tablewright.operators.sets import union_by_name
from tablewright.operators.splits import (
    FOLDS,
    HOLDOUT,
    HOLDOUT_FRACTION,
    SEED,
    TRAIN,
    holdout_split,
    filter_by_role,
)
from tablewright.plans.age_features import (
    AGE_HOLDOUT_SPLIT_SQL,
    SPECIMEN_VECTOR_SQL,
    specimen_features,
)
from tablewright.plans.age_prediction import KNN_REGRESSOR, read_labelled
from tablewright.runtime import (
    map_concurrently,
    materialize,
    memoize,
    create_small_dataframe,
)
from tablewright.sources.parquet import load_table
from tablewright.tuning.spaces import Choice, IntRange, Params
from tablewright.tuning.sweep import Sweep, Trial

MAX_NEIGHBORS = 100
MINKOWSKI_ORDERS = (1, 2)
KNN_SEARCH_SPACE = {
    "k": IntRange(1, MAX_NEIGHBORS),
    "weights": Choice(WEIGHTINGS),
    "p": Choice(MINKOWSKI_ORDERS),
}


def tune_knn(
    spark: SparkSession,
    get_labelled_df: Callable[[], DataFrame],
    trials_path: str,
    description: str,
    trials: int,
) -> list[Trial]:
    """Run a Bayesian search to minimize holdout RMSE and return the trials, best first.

    All trials share one neighbour join per metric. The join and ``get_labelled_df`` run only if a new trial needs them.
    """
    get_model = memoize(
        lambda: KnnRegressor(MAX_NEIGHBORS).fit(
            filter_by_role(get_labelled_df(), TRAIN)
        )
    )

    @cache
    def get_error_curves(p: int) -> dict[tuple[str, int], float]:
        curves_df = (
            get_model()
            .under_order(p)
            .error_curves(filter_by_role(get_labelled_df(), HOLDOUT), rounded=True)
        )
        return {(row.weights, row.k): row.rmse for row in curves_df.collect()}

    def evaluate_params(params: Params) -> tuple[float | None, dict]:
        return get_error_curves(params["p"]).get((params["weights"], params["k"])), {}

    description = f"age neighbours on {description}"
    sweep = Sweep(
        KNN_SEARCH_SPACE,
        trials_path,
        description,
        maximize=False,
        random_trials=5,
        seed=SEED,
    )
    return sweep.ranked(sweep.run(spark, evaluate_params, trials))


def sweep_age_neighbors(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    holdout_share: float = HOLDOUT_FRACTION,
    trials: int = 100,
) -> DataFrame:
    """Run a Bayesian search to minimize holdout RMSE and return one row per trial.

    Trials are recorded in ``<output_dir>/trials``; rerun the job to resume or to increase the trial budget.
    """
    get_labelled_df = memoize(lambda: read_labelled(spark, train_path, holdout_share))
    description = f"{train_path}, holding out {holdout_share}"
    ranked_trials = tune_knn(
        spark, get_labelled_df, f"{output_dir}/trials", description, trials
    )
    rows = [
        (
            t.trial,
            *(t.params[name] for name in KNN_SEARCH_SPACE),
            t.score,
            t is ranked_trials[0],
        )
        for t in ranked_trials
    ]
    return create_small_dataframe(
        spark,
        sorted(rows),
        "trial int, k int, weights string, p int, rmse double, is_best boolean",
    )


def _load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_split(
        filter_valid_rows(specimen_features(load_table(spark, data_dir, "age_train")))
    )


def knn_cross_validated_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-fold cross-validated RMSE of all 400 hyperparameter combinations using six joins.

    Ties are broken by lower k, then lower p, then 'uniform' weighting.
    """
    train_df = filter_by_role(_load_labelled(spark, data_dir), TRAIN)
    fold_filters = [col("fold") == fold for fold in range(FOLDS)]
    models = map_concurrently(
        spark,
        lambda in_fold: KnnRegressor(MAX_NEIGHBORS).fit(train_df.filter(~in_fold)),
        fold_filters,
    )

    def evaluate_fold(fold_and_order: tuple[int, int]) -> DataFrame:
        fold, p = fold_and_order
        return (
            models[fold]
            .under_order(p)
            .error_curves(train_df.filter(fold_filters[fold]))
            .withColumn("p", lit(p))
        )

    fold_scores_df = union_by_name(
        map_concurrently(
            spark,
            evaluate_fold,
            product(range(FOLDS), MINKOWSKI_ORDERS),
            threads=FOLDS * len(MINKOWSKI_ORDERS),
        )
    )
    cv_scores_df = materialize(
        fold_scores_df.groupBy("k", "weights", "p").agg(avg("rmse").alias("cv_rmse"))
    )
    sort_key = expr("struct(round(cv_rmse, 9), k, p, weights != 'uniform')")
    return cv_scores_df.withColumn(
        "is_best", sort_key == cv_scores_df.agg(F.min(sort_key)).scalar()
    )


LABELLED_SPECIMENS_SQL = f"""
SELECT row_id, role, fold, age, {SPECIMEN_VECTOR_SQL} AS v FROM age_train JOIN ({AGE_HOLDOUT_SPLIT_SQL}) USING (row_id)
"""

KNN_CROSS_VALIDATED_GRID_SQL = f"""
WITH training AS (SELECT * FROM ({LABELLED_SPECIMENS_SQL}) WHERE role = 'train'),
pairs AS (
    SELECT q.row_id, q.fold, q.age, p, t.row_id AS other, t.age AS other_age,
           if(p = 2, list_distance(q.v, t.v), {" + ".join(f"abs(q.v[{i}] - t.v[{i}])" for i in range(1, 11))}) AS d
    FROM training q JOIN training t ON q.fold <> t.fold, (VALUES (1), (2)) AS orders(p)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id, p ORDER BY round(d, 9), other) AS place,
           count(*) OVER (PARTITION BY row_id, p) AS places,
           if(min(d) OVER (PARTITION BY row_id, p) = 0, (d = 0)::DOUBLE, 1 / d) AS share
    FROM pairs QUALIFY place <= 100),
estimates AS (
    SELECT fold, p, age, place, places, avg(other_age) OVER so_far AS "uniform",
           sum(share * other_age) OVER so_far / sum(share) OVER so_far AS distance
    FROM ranked WINDOW so_far AS (PARTITION BY row_id, p ORDER BY place)),
folds AS (
    SELECT k, weights, p, fold, sqrt(avg(pow(estimate - age, 2))) AS rmse
    FROM (SELECT *, unnest(range(place, if(place = places, 101, place + 1))) AS k FROM estimates)
         UNPIVOT (estimate FOR weights IN ("uniform", distance))
    GROUP BY ALL)
SELECT k::INT AS k, weights, p, avg(rmse) AS cv_rmse,
       row_number() OVER (ORDER BY round(avg(rmse), 9), k, p, weights DESC) = 1 AS is_best
FROM folds GROUP BY k, weights, p
"""


def knn_scaler_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned KNN model's holdout RMSE for each scaler. Scalers are fitted on the training rows."""
    labelled_df = _load_labelled(spark, data_dir)
    train_df = filter_by_role(labelled_df, TRAIN)
    holdout_df = filter_by_role(labelled_df, HOLDOUT)

    def evaluate_scaler(name: str) -> tuple[str, float | None]:
        scaler = SCALERS[name](train_df)
        return (
            name,
            regression_report(
                KNN_REGRESSOR.fit(scaler(train_df)).transform(scaler(holdout_df))
            )
            .first()
            .rmse_rounded,
        )

    return create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate_scaler, SCALERS, threads=len(SCALERS)),
        "scaler string, rmse double",
    )


KNN_SCALER_COMPARISON_SQL = f"""
WITH labelled AS ({LABELLED_SPECIMENS_SQL}),
entries AS (SELECT row_id, role, age, unnest(v) AS x, unnest(range(10)) AS i, sqrt(list_dot_product(v, v)) AS norm
            FROM labelled),
fitted AS (
    SELECT i, unnest(['none', 'normalize', 'standard', 'minmax', 'robust']) AS scaler,
           unnest([0, 0, avg(x), min(x), median(x)]) AS centre,
           unnest([1, NULL, stddev_pop(x), max(x) - min(x), quantile_cont(x, 0.75) - quantile_cont(x, 0.25)]) AS divisor
    FROM entries WHERE role = 'train' GROUP BY i),
scaled AS (
    SELECT scaler, row_id, role, age,
           list((x - centre) / coalesce(nullif(coalesce(divisor, norm), 0), 1) ORDER BY i) AS v
    FROM entries JOIN fitted USING (i) GROUP BY ALL),
nearest AS (
    SELECT scaler, q.row_id, q.age, t.age AS other_age, list_distance(q.v, t.v) AS d
    FROM scaled q JOIN scaled t USING (scaler) WHERE q.role = 'holdout' AND t.role = 'train'
    QUALIFY row_number() OVER (PARTITION BY scaler, q.row_id ORDER BY round(d, 9), t.row_id) <= 17),
estimates AS (
    SELECT scaler, age, coalesce(avg(other_age) FILTER (d = 0), sum(other_age / d) / sum(1 / d)) AS estimate
    FROM nearest GROUP BY scaler, row_id, age)
SELECT scaler, sqrt(avg(pow(round_even(estimate, 0) - age, 2))) AS rmse
FROM unnest({list(SCALERS)}) AS scalers(scaler) LEFT JOIN estimates USING (scaler) GROUP BY 1
"""
