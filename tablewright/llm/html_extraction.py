"""Extract the main text of web pages with a recurrent block labeller (based on Leonhardt, Anand and Khosla, 2020).

Each page is a sequence of text leaves. A bidirectional LSTM processes their tag paths and hashed words, so each leaf is
classified using the context of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from tablewright.llm.batches import map_chunks, lengths_to_offsets, concat_ranges
from tablewright.llm.bilstm import Batch, BiLstm
from tablewright.llm.html_blocks import parse_page
from tablewright.llm.html_features import (
    PATH_WIDTH,
    FEATURE_DIM,
    PageOutline,
    extract_leaf_features,
)
from tablewright.llm.html_supervision import (
    Example,
    SyntheticPageGenerator,
    label_by_markup,
)
from tablewright.settings import require_positive

_PAGES_PER_BATCH = 24
_SAMPLE_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class MainTextModel:
    """A trained block labeller."""

    network: BiLstm

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the extracted article ``text`` and its length ``n_chars`` for each row.

        Leaves labelled as content are joined with newlines in document order. Each row is processed independently, with
        no truncation or shuffle. Null or empty ``html``, or a page with no content, produces an empty string.
        """
        input_df = pages.select("page_id", "url", "html")
        schema = f"page_id {input_df.dtypes[0][1]}, url string, text string"
        texts = map_chunks(
            input_df,
            lambda chunk: {"text": self.main_texts(chunk["html"].to_pylist())},
            schema,
            "html",
        )
        return texts.withColumn("n_chars", length("text").cast("bigint"))

    def main_texts(self, sources: Sequence[str | None]) -> list[str]:
        """Extract the main text from a batch of HTML strings. See ``extract``."""
        outlines = [PageOutline.of(parse_page(source)) for source in sources]
        lengths = np.array([len(outline.leaves) for outline in outlines], np.int64)
        is_content = (
            self.network.probabilities(extract_leaf_features(outlines), lengths) >= 0.5
        )
        return [
            "\n".join(leaf.text for leaf in compress(outline.leaves, mask))
            for outline, mask in zip(
                outlines, np.split(is_content, lengths_to_offsets(lengths)[1:])
            )
        ]


@dataclass(frozen=True)
class BlockLabeller:
    """Trains a ``MainTextModel`` on a bounded sample plus ``layouts`` synthetic pages generated from the sample's prose.

    Pages are sampled by a hash of their HTML: at most ``max_pages`` distinct pages, each with at most
    ``max_page_chars`` characters and ``max_page_leaves`` leaves. These limits apply to training only.
    """

    max_pages: int = 200
    max_page_chars: int = 200_000
    max_page_leaves: int = 500
    layouts: int = 2_400
    steps: int = 800
    embedding: int = 48
    hidden: int = 24
    learning_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(
            self,
            "max_pages",
            "layouts",
            "steps",
            "embedding",
            "hidden",
            "learning_rate",
        )

    def fit(self, pages: DataFrame) -> MainTextModel:
        """Train on the ``html`` column of ``pages``. If there are no pages, only synthetic ones are used."""
        outlines = (
            PageOutline.of(parse_page(source)) for source in self._sample(pages)
        )
        examples = [
            (outline, label_by_markup(outline))
            for outline in outlines
            if 0 < len(outline.leaves) <= self.max_page_leaves
        ]
        prose = [
            leaf.text
            for outline, labels in examples
            for leaf, label in zip(outline.leaves, labels)
            if label == 1
        ]
        page_generator = SyntheticPageGenerator(prose, self.seed)
        examples += [page_generator.example() for _ in range(self.layouts)]

        rng = np.random.default_rng(self.seed)
        network = BiLstm.untrained(FEATURE_DIM, self.embedding, self.hidden, rng)
        learning_rates = np.linspace(
            self.learning_rate, 0, self.steps, endpoint=False
        ).tolist()
        return MainTextModel(
            network.trained(_generate_training_batches(examples, rng), learning_rates)
        )

    def _sample(self, pages: DataFrame) -> list[str]:
        """Sample distinct pages by hash. Prefiltering keeps the final top-k input small regardless of the task count."""
        sample_hash = pmod(xxhash64("html"), lit(_SAMPLE_HASH_RANGE))
        fraction = 4 * self.max_pages / max(pages.count(), 1)
        candidates = pages.select("html").filter(
            (sample_hash < fraction * _SAMPLE_HASH_RANGE)
            & length("html").between(1, self.max_page_chars)
        )
        return [
            row.html
            for row in candidates.distinct()
            .orderBy(sample_hash)
            .limit(self.max_pages)
            .collect()
        ]


def _generate_training_batches(
    examples: Sequence[Example], rng: np.random.Generator
) -> Iterator[Batch]:
    """Yield random batches indefinitely, randomly clearing or setting tag path bits to generalise to unseen sites."""
    features = extract_leaf_features([outline for outline, _ in examples])
    labels = np.concatenate([labels for _, labels in examples])
    lengths = np.array([len(labels) for _, labels in examples])
    offsets = lengths_to_offsets(lengths)
    while True:
        page_indices = rng.integers(len(examples), size=_PAGES_PER_BATCH)
        row_indices = concat_ranges(offsets[page_indices], lengths[page_indices])
        batch_features = features[row_indices]
        noise = np.repeat(
            rng.random((len(page_indices), PATH_WIDTH)), lengths[page_indices], axis=0
        )
        batch_features[:, :PATH_WIDTH] = np.where(
            noise < 0.2, noise < 0.02, batch_features[:, :PATH_WIDTH]
        )
        yield batch_features, lengths[page_indices], labels[row_indices]
