"""Feature engineering for predicting shellfish age from measurements.

Each ``*_SQL`` constant is the DuckDB reference query for the function above it; the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablewright.functions.values import finite_or_null
from tablewright.operators.encoding import (
    CategoryEncoder,
    assemble_features,
    filter_valid_rows,
)
from tablewright.operators.scaling import normalize_rows
from tablewright.operators.sets import union_tagged
from tablewright.operators.splits import holdout_split
from tablewright.runtime import output_path
from tablewright.sources.parquet import load_table
from tablewright.sources.schemas import MEASUREMENT_COLUMNS

# Female, immature and male.
GENDERS = CategoryEncoder("gender", ("F", "I", "M"))
BASIC_FEATURES = (
    *(f"gender_{value}" for value in GENDERS.values),
    *MEASUREMENT_COLUMNS,
)
EXTENDED_FEATURES = (*BASIC_FEATURES, "weight5", "weight_ratio")


def with_feature_columns(specimens_df: DataFrame) -> DataFrame:
    """One-hot encode gender, replace non-finite measurements with null and add derived weight features.

    ``weight5`` is the weight lost in dissection, and ``weight_ratio`` is whole weight divided by dissected weight.
    """
    return (
        GENDERS.to_columns(specimens_df)
        .withColumns({name: finite_or_null(name) for name in MEASUREMENT_COLUMNS})
        .withColumn("weight5", expr("weight1 - (weight2 + weight3 + weight4)"))
        .withColumn("weight_ratio", expr("try_divide(weight1, weight1 - weight5)"))
    )


def specimen_features(
    specimens_df: DataFrame, features: tuple[str, ...] = BASIC_FEATURES
) -> DataFrame:
    """Return ``row_id``, the ``features`` vector and, if the input has an ``age`` column, ``label``."""
    return assemble_features(
        with_feature_columns(specimens_df),
        features,
        "age" if "age" in specimens_df.columns else None,
    )


_FINITE_MEASUREMENTS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASUREMENT_COLUMNS
)
_BASIC_FEATURES_SQL = ", ".join(
    [
        *(f"if(gender = '{value}', 1, 0)::DOUBLE" for value in GENDERS.values),
        *MEASUREMENT_COLUMNS,
    ]
)
_ALL_FINITE_SQL = " AND ".join(f"isfinite({name})" for name in MEASUREMENT_COLUMNS)
_TRAIN_TEST_UNION_SQL = """
(SELECT 'age_train' AS source, * FROM age_train UNION ALL BY NAME SELECT 'age_test' AS source, * FROM age_test)"""
SPECIMEN_VECTOR_SQL = f"CASE WHEN {_ALL_FINITE_SQL} THEN [{_BASIC_FEATURES_SQL}] END"


def _load_train_test_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_tagged(
        {name: load_table(spark, data_dir, name) for name in ("age_train", "age_test")}
    )


def age_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one table of the twelve extended features for labelled and unlabelled specimens, preserving nulls."""
    derived_columns = ["weight5", "weight_ratio"]
    features_df = assemble_features(
        with_feature_columns(_load_train_test_union(spark, data_dir)),
        EXTENDED_FEATURES,
        "age",
        keep=["source", *derived_columns],
    )
    return features_df.select("source", "row_id", *derived_columns, "features", "label")


AGE_FEATURE_TABLE_SQL = f"""
SELECT source, row_id, weight1 - (weight2 + weight3 + weight4) AS weight5,
       weight1 / nullif(weight1 - weight5, 0) AS weight_ratio,
       [{_BASIC_FEATURES_SQL}, weight5, weight_ratio] AS features, age AS label
FROM (SELECT * REPLACE ({_FINITE_MEASUREMENTS}) FROM {_TRAIN_TEST_UNION_SQL})
"""


def gender_one_hot_fit(
    spark: SparkSession, data_dir: str, categories_path: str | None = None
) -> DataFrame:
    """Fit a one-hot gender encoder on the labelled specimens and apply it to all specimens.

    The categories are saved for ``CategoryEncoder.load`` to ``categories_path``, or to a scratch path that is logged.
    """
    encoder = CategoryEncoder.fit(load_table(spark, data_dir, "age_train"), "gender")
    encoder.save(spark, output_path(spark, categories_path, "gender_categories"))
    return encoder.to_array(_load_train_test_union(spark, data_dir)).select(
        "source", "row_id", "indicators", "hot_column"
    )


GENDER_ONE_HOT_SQL = f"""
SELECT source, row_id, [if(gender = category, 1, 0) FOR category IN categories] AS indicators,
       CASE WHEN list_contains(categories, gender) THEN 'gender_' || gender END AS hot_column
FROM {_TRAIN_TEST_UNION_SQL},
     (SELECT coalesce(list_sort(list(DISTINCT gender)), []) AS categories FROM age_train WHERE gender IS NOT NULL)
"""


def unit_length_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled specimen's feature vector normalized to unit length, along with its original norm."""
    normalized_df = normalize_rows(
        specimen_features(load_table(spark, data_dir, "age_train"))
    )
    return normalized_df.select("row_id", "norm", col("features").alias("normalized"))


UNIT_LENGTH_SPECIMENS_SQL = f"""
SELECT row_id, norm, [if(norm = 0, x, x / norm) FOR x IN v] AS normalized
FROM (SELECT row_id, {SPECIMEN_VECTOR_SQL} AS v, sqrt(list_sum([x * x FOR x IN v])) AS norm FROM age_train)
"""


def age_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role and fold of each valid labelled specimen."""
    return holdout_split(
        filter_valid_rows(
            specimen_features(load_table(spark, data_dir, "age_train"))
        ).select("row_id")
    )


AGE_HOLDOUT_SPLIT_SQL = f"""
SELECT row_id, if(place < 0, 'holdout', 'train') AS role, CASE WHEN place >= 0 THEN place % 3 END::INT AS fold
FROM (SELECT row_id, row_number() OVER (ORDER BY md5('20220923:' || row_id)) - 1 - (count(*) OVER () + 4) // 5 AS place
      FROM age_train WHERE age IS NOT NULL AND {_ALL_FINITE_SQL})
"""
