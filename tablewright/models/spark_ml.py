"""Adapters for using this library's learners and scorers in ``pyspark.ml`` pipelines and validators."""

from __future__ import annotations

from dataclasses import fields, replace

from pyspark import ml
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param
from pyspark.sql import DataFrame

from tablewright.models.base import Learner, Model
from tablewright.operators.encoding import filter_valid_rows
from tablewright.tuning.cross_validation import Scorer


def _with_array_features(df: DataFrame) -> DataFrame:
    is_vector = isinstance(df.schema["features"].dataType, VectorUDT)
    return df.withColumn("features", vector_to_array("features")) if is_vector else df


class LearnerStage(ml.Estimator):
    """Wraps a learner as an ``Estimator``, exposing each setting as a ``Param`` of the same name."""

    def __init__(self, learner: Learner):
        super().__init__()
        self.learner = learner
        for setting in fields(learner):
            setattr(
                self,
                setting.name,
                Param(self, setting.name, f"{type(learner).__name__}.{setting.name}"),
            )
        self._setDefault(
            **{
                setting.name: getattr(learner, setting.name)
                for setting in fields(learner)
            }
        )

    def _fit(self, dataset: DataFrame) -> ModelStage:
        settings = {
            param.name: value for param, value in self.extractParamMap().items()
        }
        return ModelStage(
            replace(self.learner, **settings).fit(
                filter_valid_rows(_with_array_features(dataset))
            )
        )


class ModelStage(ml.Model):
    """Wraps a fitted model as a ``Transformer``."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(_with_array_features(dataset))


class ScorerEvaluator(Evaluator):
    """Wraps a ``Scorer`` as an ``Evaluator``."""

    def __init__(self, scorer: Scorer):
        super().__init__()
        self.scorer = scorer

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(self.scorer.aggregate()).first()[0]

    def isLargerBetter(self) -> bool:
        return self.scorer.higher_is_better
