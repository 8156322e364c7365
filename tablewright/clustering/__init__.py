"""Clustering algorithms.

Each algorithm is a frozen dataclass of hyperparameters. Its ``fit_predict`` takes rows with a unique ``row_id`` and
finite ``features`` and returns ``row_id``, ``cluster`` (null for noise) and any algorithm-specific columns.
"""
