"""Supervised learning estimators.

Each estimator is a frozen dataclass of hyperparameters. Its ``fit`` takes a DataFrame with ``row_id``, ``features`` and
``label`` columns and returns a model whose ``transform`` adds a ``prediction`` column. The prediction is null unless
all of the row's features are finite.
"""
