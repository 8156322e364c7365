"""Document-level toxicity scoring based on the highest-scoring passages.

Words are scored by their log-odds of coming from toxic text, and a linear scan finds all maximal-scoring segments.
An extreme-value model converts each segment score to a p-value adjusted for document length, so a short insult is not
diluted by a long document and long documents do not accumulate false positives by chance. The evidence from the
significant passages is summed and calibrated to a probability with logistic regression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from tablewright.blocks import Columns
from tablewright.llm.batches import iter_chunks, build_list_array, map_chunks
from tablewright.llm.lexicon import ANY_WORD, Lexicon, Tokens
from tablewright.llm.segments import ExtremeValueModel
from tablewright.llm.sketches import compute_lsh_buckets, build_shingle_sets
from tablewright.llm.words import TokenizedTexts
from tablewright.runtime import Workspace, ship_package
from tablewright.settings import require_between, require_positive

_PASSAGES_SCHEMA = (
    "array<struct<start: int, end: int, log_odds: double, p_value: double>>"
)
# Training texts are treated as near-duplicates if they share a bucket in any of these LSH bands.
_COPY_SHINGLE_WORDS = 3
_COPY_BANDS = 6
_COPY_BAND_ROWS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon and its calibration. A passage is significant if its p-value is at most ``significance``."""

    lexicon: Lexicon
    extremes: ExtremeValueModel
    significance: float
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the significant ``passages`` for each row.

        Passage offsets are in code points, with an exclusive end. The score depends only on the text. Null or empty
        text gets the same score as any other text with no toxic terms.
        """
        text_df = docs.select("doc_id", "text")
        schema = (
            f"doc_id {text_df.dtypes[0][1]}, score double, passages {_PASSAGES_SCHEMA}"
        )
        return map_chunks(text_df, lambda chunk: self._judge(chunk["text"]), schema)

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` whose score is below ``threshold``."""
        ship_package(docs.sparkSession)

        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
            return pa.array(
                np.concatenate(
                    [[], *(self._judge(chunk["text"])["score"] for chunk in chunks)]
                )
            )

        return docs.filter(arrow_udf(score_texts, "double")("text") < threshold)

    def _judge(self, texts: pa.Array) -> Columns:
        tokens = Tokens.split(texts)
        words = tokens.words
        segments_by_text = self.lexicon.segments(tokens)
        text_indices = np.repeat(
            np.arange(len(segments_by_text)),
            [len(segments) for segments in segments_by_text],
        )
        starts, ends, cumsum_start, cumsum_end = np.reshape(
            [segment for segments in segments_by_text for segment in segments], (-1, 4)
        ).T
        surprisal = self.extremes.surprise(
            cumsum_end - cumsum_start, words.counts[text_indices]
        )
        evidence = _compute_evidence(
            text_indices, surprisal, len(segments_by_text), self.significance
        )

        is_significant = surprisal >= -math.log(self.significance)
        text_indices = text_indices[is_significant]
        first_words, last_words = (
            words.firsts[text_indices] + positions[is_significant].astype(np.int64)
            for positions in (starts, ends - 1)
        )
        offsets = _to_code_point_offsets(
            words,
            text_indices,
            np.array([words.starts[first_words], words.ends[last_words]]),
        )
        passages = pa.StructArray.from_arrays(
            [
                *offsets,
                (cumsum_end - cumsum_start)[is_significant],
                np.exp(-surprisal[is_significant]),
            ],
            ["start", "end", "log_odds", "p_value"],
        )
        return {
            "score": _sigmoid(self.intercept + self.slope * evidence),
            "passages": build_list_array(
                np.bincount(text_indices, minlength=len(segments_by_text)), passages
            ),
        }


@dataclass(frozen=True)
class Toxicity:
    """Trains a toxicity model on at most ``max_rows_per_class`` labelled ids per class, sampled by id hash.

    The lexicon is selected from the ``max_terms`` best-supported terms; see ``Lexicon.estimate`` for its other
    settings. Calibration uses out-of-fold scores from cross-validation with ``folds`` folds. Near-duplicates are
    removed before training; otherwise every rare word in a heavily duplicated toxic text would be learned as toxic.
    """

    max_rows_per_class: int = 20_000
    max_terms: int = 100_000
    prior_uses: float = 1.0
    min_log_odds: float = 2.5
    min_support: float = 10.0
    significance: float = 0.05
    folds: int = 5

    def __post_init__(self) -> None:
        require_positive(
            self,
            "max_rows_per_class",
            "max_terms",
            "prior_uses",
            "min_log_odds",
            "significance",
        )
        require_between(self, folds=(2, 20), significance=(0, 1))

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the ``docs`` labelled 0 or 1 in ``labels``, which has ``doc_id`` and ``toxic`` columns.

        Other labels and null ids are ignored, and an id with both labels is treated as toxic. If there are no valid
        labels, or no toxic ones, the lexicon is empty and every text gets the same low score.
        """
        valid_labels = labels.select("doc_id", col("toxic").try_cast("int")).filter(
            "doc_id IS NOT NULL AND toxic IN (0, 1)"
        )
        with Workspace(docs.sparkSession) as work:
            valid_labels = work.store(
                valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            )
            class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
            examples = work.store(
                self._without_copies(self._labelled_texts(docs, valid_labels), work)
            )
            terms, counts = self._term_counts(examples, work)
            total_counts = counts.sum(axis=1)
            fold_lexicons = [
                self._lexicon(terms, total_counts - counts[:, fold])
                for fold in range(self.folds)
            ]
            scored = (
                _score_held_out_segments(examples, fold_lexicons)
                .toArrow()
                .sort_by("example")
            )

        toxic = scored["toxic"].to_numpy()
        lengths = scored["n_words"].to_numpy()
        scores_by_text = scored["scores"].combine_chunks()
        text_indices = scores_by_text.value_parent_indices().to_numpy()
        scores = scores_by_text.flatten().to_numpy()
        extreme_value_model = ExtremeValueModel.fit(
            scores[toxic[text_indices] == 0],
            self.min_log_odds,
            int(lengths[toxic == 0].sum()),
        )
        evidence = _compute_evidence(
            text_indices,
            extreme_value_model.surprise(scores, lengths[text_indices]),
            len(toxic),
            self.significance,
        )
        intercept, slope = _fit_logistic_regression(evidence, toxic)
        # Correct the intercept for per-class downsampling to restore the class prior of the full label set.
        downsampling_factors = [
            max(class_sizes.get(label, 0) / self.max_rows_per_class, 1)
            for label in (0, 1)
        ]
        intercept += math.log(downsampling_factors[1] / downsampling_factors[0])
        return ToxicityModel(
            self._lexicon(terms, total_counts),
            extreme_value_model,
            self.significance,
            intercept,
            slope,
        )

    def _lexicon(self, terms: np.ndarray, counts: np.ndarray) -> Lexicon:
        return Lexicon.estimate(
            terms, counts, self.prior_uses, self.min_log_odds, self.min_support
        )

    def _labelled_texts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        clean_sample, toxic_sample = (
            labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(self.max_rows_per_class)
            for label in (0, 1)
        )
        return (
            docs.select("doc_id", "text")
            .join(broadcast(clean_sample.union(toxic_sample)), "doc_id")
            .drop("doc_id")
        )

    def _without_copies(self, texts: DataFrame, work: Workspace) -> DataFrame:
        """Remove near-duplicates within each class and return ``example``, ``fold``, ``toxic`` and ``text``.

        A text is kept only if it has the lowest ``example`` hash in each of its LSH buckets.
        """

        def assign_buckets(chunk: pa.RecordBatch) -> Columns:
            buckets = compute_lsh_buckets(
                build_shingle_sets(chunk["text"], _COPY_SHINGLE_WORDS),
                _COPY_BANDS,
                _COPY_BAND_ROWS,
            )
            return {
                "buckets": build_list_array(
                    np.full(len(buckets), _COPY_BANDS), buckets.ravel()
                )
            }

        distinct_texts = texts.distinct().withColumn(
            "example", xxhash64("toxic", "text")
        )
        schema = "example bigint, toxic int, text string, buckets array<bigint>"
        texts_with_buckets = work.store(
            map_chunks(distinct_texts, assign_buckets, schema)
        )
        bucket_members = texts_with_buckets.select(
            "example", "toxic", explode("buckets").alias("bucket")
        )
        min_example = F.min("example").over(Window.partitionBy("toxic", "bucket"))
        duplicates = (
            bucket_members.withColumn("first", min_example)
            .filter("example > first")
            .select("example")
        )
        deduplicated = texts_with_buckets.drop("buckets").join(
            duplicates, "example", "left_anti"
        )
        return deduplicated.withColumn("fold", pmod("example", lit(self.folds)))

    def _term_counts(
        self, examples: DataFrame, work: Workspace
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms most strongly associated with toxic text, and their counts by fold and class."""
        count_columns = [
            f"{label}{fold}"
            for fold in range(self.folds)
            for label in ("clean", "toxic")
        ]

        def count_chunk_terms(chunk: pa.RecordBatch) -> Columns:
            groups = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
            terms, counts = Tokens.split(chunk["text"]).count_terms(
                groups, len(count_columns)
            )
            return {"term": terms, **dict(zip(count_columns, counts.T))}

        partial_counts = map_chunks(
            examples,
            count_chunk_terms,
            ", ".join(["term bigint", *(f"{name} int" for name in count_columns)]),
        )
        clean_count, toxic_count = (
            expr(" + ".join(count_columns[label::2])) for label in (0, 1)
        )
        is_total = col("term") == ANY_WORD
        counts = partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        counts = work.store(counts.filter(is_total | (toxic_count > 1)))
        (base_rate,) = counts.filter(is_total).select(
            (toxic_count + 1) / (clean_count + toxic_count + 2)
        ).first() or (0.5,)
        association = (toxic_count - base_rate * (clean_count + toxic_count)) / sqrt(
            clean_count + toxic_count
        )
        top_terms = (
            counts.filter(is_total | (association > 0))
            .orderBy(~is_total, -association, "term")
            .limit(self.max_terms + 1)
        )
        columns = [
            column.to_numpy()
            for column in top_terms.select("term", *count_columns).toArrow().columns
        ]
        return columns[0], np.column_stack(columns[1:]).reshape(-1, self.folds, 2)


def _score_held_out_segments(
    examples: DataFrame, fold_lexicons: list[Lexicon]
) -> DataFrame:
    """Score each example's segments with the lexicon trained on the other folds."""

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens = Tokens.split(chunk["text"])
        segments_by_fold = [lexicon.segments(tokens) for lexicon in fold_lexicons]
        segments_by_text = (
            segments_by_fold[fold][row]
            for row, fold in enumerate(chunk["fold"].to_pylist())
        )
        return {
            "n_words": tokens.words.counts,
            "scores": [
                [segment.score for segment in segments] for segments in segments_by_text
            ],
        }

    return map_chunks(
        examples,
        score_chunk,
        "example bigint, toxic int, n_words bigint, scores array<double>",
    )


def _compute_evidence(
    text_indices: np.ndarray, surprisal: np.ndarray, n_texts: int, significance: float
) -> np.ndarray:
    """Return log1p of each text's total surprisal over its significant segments.

    A text with no significant segments uses its highest segment surprisal instead.
    """
    evidence = np.bincount(
        text_indices,
        np.where(surprisal >= -math.log(significance), surprisal, 0),
        n_texts,
    ).astype(float)
    np.maximum.at(evidence, text_indices, surprisal)
    return np.log1p(evidence)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope of a logistic regression, with a weak prior that texts without evidence are clean.

    Updates use a fixed bound on the Hessian, so they cannot overshoot when the classes are separable.
    """
    prior_mean = np.array([-3.0, 2.0])
    prior_precision = 0.5
    design_matrix = np.column_stack([np.ones(len(evidence)), evidence])
    inverse_hessian_bound = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + prior_precision * np.eye(2)
    )
    weights = prior_mean.copy()
    while True:
        update = inverse_hessian_bound @ (
            design_matrix.T @ (labels - _sigmoid(design_matrix @ weights))
            - prior_precision * (weights - prior_mean)
        )
        weights += update
        if np.abs(update).max() < 1e-4:
            return float(weights[0]), float(weights[1])


def _to_code_point_offsets(
    words: TokenizedTexts, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert ``byte_offsets`` into ``words.raw`` to code point offsets from the start of each text."""
    continuation_offsets = np.flatnonzero(words.raw >> 6 == 0b10)
    text_starts = words.text_starts[text_indices]
    return (
        byte_offsets
        - np.searchsorted(continuation_offsets, byte_offsets)
        - (text_starts - np.searchsorted(continuation_offsets, text_starts))
    )
