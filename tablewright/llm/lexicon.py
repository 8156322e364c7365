"""Log-odds of words in toxic versus clean text, with an informative Dirichlet prior (Monroe et al., 2008).

The terms of a word are the word itself and its prefixes, so that inflected forms share counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.blocks import hash_keys
from tablewright.llm.batches import concat_ranges
from tablewright.llm.segments import Segment, find_maximal_segments
from tablewright.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

MIN_STEM_BYTES = 4
MAX_STEM_BYTES = 12
# Sentinel term counted once for every word, so that its counts are the sizes of the two corpora.
ANY_WORD = 0
_OTHER_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Tokens:
    """Lower-cased words, dictionary-encoded as ``codes``. ``terms[i]`` comes from the word with code ``owners[i]``."""

    words: TokenizedTexts
    codes: np.ndarray
    terms: np.ndarray
    owners: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Tokens:
        """Tokenize into alphanumeric words. Normalization maps code points one-to-one, so offsets stay valid."""
        words = TokenizedTexts.split(
            pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_SEPARATOR, " ")),
            ALPHANUMERIC_TABLE,
        )
        encoded = pa.array(words.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_codes = np.arange(len(encoded.dictionary))
        word_indices = np.zeros(len(distinct_codes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        starts = words.starts[word_indices]
        max_stem_lengths = np.minimum(words.ends[word_indices] - starts, MAX_STEM_BYTES)
        stem_counts = np.maximum(max_stem_lengths - MIN_STEM_BYTES + 1, 0)
        stem_hashes = words.hash_bytes(
            np.repeat(starts, stem_counts), concat_ranges(MIN_STEM_BYTES, stem_counts)
        )
        terms = np.concatenate(
            [hash_keys(words.hashes[word_indices], 1), stem_hashes]
        ).view(np.int64)
        return cls(
            words,
            codes,
            terms,
            np.concatenate([distinct_codes, np.repeat(distinct_codes, stem_counts)]),
        )

    @property
    def distinct(self) -> int:
        return int(self.codes.max(initial=-1)) + 1

    def count_terms(
        self, group_ids: np.ndarray, num_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and their counts in each group of texts. A word counts once per text."""
        text_ids = np.repeat(np.arange(len(group_ids)), self.words.counts)
        text_ids, codes = np.divmod(
            pc.unique(pa.array(text_ids * self.distinct + self.codes)).to_numpy(),
            self.distinct or 1,
        )
        word_counts = np.bincount(
            group_ids[text_ids] * self.distinct + codes,
            minlength=num_groups * self.distinct,
        )
        encoded = pa.array(
            np.append(self.terms, np.full(self.distinct, ANY_WORD))
        ).dictionary_encode()
        word_codes = np.append(self.owners, np.arange(self.distinct))
        term_counts = [
            np.bincount(encoded.indices.to_numpy(), counts[word_codes])
            for counts in word_counts.reshape(num_groups, -1)
        ]
        return encoded.dictionary.to_numpy(), np.array(term_counts, np.int64).T


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``terms`` in ascending order, their log-odds, and ``drift``, the negative score of any other word."""

    terms: np.ndarray
    log_odds: np.ndarray
    drift: float

    @classmethod
    def estimate(
        cls,
        terms: np.ndarray,
        counts: np.ndarray,
        prior_count: float,
        min_log_odds: float,
        min_support: float,
    ) -> Lexicon:
        """Estimate a lexicon from the clean and toxic ``counts`` of ``terms``, which must include ``ANY_WORD``.

        The prior adds ``prior_count`` pseudocounts to every term, split between the corpora in proportion to their
        sizes. Support is the log-likelihood ratio of a term's counts against that same split.
        """
        corpus_sizes = counts[terms == ANY_WORD].sum(axis=0) + 1.0
        corpus_shares = corpus_sizes / corpus_sizes.sum()
        rates = (counts + prior_count * corpus_shares) / corpus_sizes
        log_odds = np.log(rates[:, 1] / rates[:, 0])
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * corpus_shares
        support = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
        selected = np.flatnonzero(
            (log_odds >= min_log_odds) & (support >= min_support) & (terms != ANY_WORD)
        )
        selected = selected[np.argsort(terms[selected])]
        # The lexicon's probability mass in toxic text reduces that of all other words. Its terms overlap, so use the
        # largest single-term excess rate as a conservative estimate of that mass.
        lexicon_mass = np.clip(
            np.max(rates[selected, 1] - rates[selected, 0], initial=0), 0.01, 0.5
        )
        return cls(terms[selected], log_odds[selected], float(np.log1p(-lexicon_mass)))

    def segments(self, tokens: Tokens) -> list[list[Segment]]:
        """Return each text's maximal segments as word offsets. A word's score is the highest log-odds of its terms."""
        scores_by_code = np.zeros(tokens.distinct)
        if len(self.terms):
            term_indices = np.searchsorted(self.terms, tokens.terms).clip(
                max=len(self.terms) - 1
            )
            in_lexicon = self.terms[term_indices] == tokens.terms
            np.maximum.at(
                scores_by_code,
                tokens.owners[in_lexicon],
                self.log_odds[term_indices[in_lexicon]],
            )
        scores = scores_by_code[tokens.codes]
        hits = np.flatnonzero(scores)
        scored_hits = list(
            zip(tokens.words.locate(hits)[1].tolist(), scores[hits].tolist())
        )
        offsets = np.searchsorted(hits, tokens.words.firsts).tolist()
        return [
            find_maximal_segments(scored_hits[start:end], self.drift)
            for start, end in zip(offsets, offsets[1:])
        ]
