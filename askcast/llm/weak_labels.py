"""Weak supervision: combine overlapping, conflicting heuristic labellers without ground truth.

Each labeller votes good or junk on a text, or abstains. Expectation-maximisation (EM) estimates
each labeller's per-class accuracy (Dawid and Skene, 1979). It only needs the row count for each
vote pattern, so a single aggregation covers the whole corpus.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, lit, when, zip_with

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Bounds the vote patterns collected to the driver: at most 3**n for n labellers.
MAX_LABELLERS = 12

# Pseudo-counts of correct and incorrect votes for each labeller and class. This prior prevents
# label switching between the two classes.
_PRIOR_RIGHT, _PRIOR_WRONG = 4, 1


def vote(is_good: Column, is_junk: Column) -> Column:
    """Build a labeller's vote column, abstaining if neither condition holds."""
    return when(is_junk, JUNK).when(is_good, GOOD).otherwise(ABSTAIN).cast("tinyint")


def prose_labellers(measures: Column) -> Mapping[str, Mapping[str, Column]]:
    """Return heuristic labellers for prose in any language with word separators.

    Labellers are grouped by the defect they detect, and each group gets its own label model. In a
    single model, the many rules that agree on one defect would outvote the few that detect another.
    """
    word_count = measures["words"]

    def vote_good_if_low(
        metric: str, good_threshold: float, junk_threshold: float, min_words: int = 1
    ) -> Column:
        value = when(word_count >= min_words, measures[metric])
        return vote(value <= good_threshold, value >= junk_threshold)

    def vote_good_if_high(
        metric: str, good_threshold: float, junk_threshold: float, min_words: int = 1
    ) -> Column:
        value = when(word_count >= min_words, measures[metric])
        return vote(value >= good_threshold, value <= junk_threshold)

    return {
        "noise": {
            "few_symbols": vote_good_if_low("symbol_share", 0.1, 0.2, min_words=5),
            "few_digits": vote_good_if_low("digit_share", 0.1, 0.3),
            "few_capitals": vote_good_if_low("capital_share", 0.2, 0.5, min_words=5),
            "words_have_letters": vote_good_if_low("letterless_words", 0.1, 0.3),
            "plain_words": vote_good_if_high("plain_words", 0.8, 0.6),
            "function_words": vote_good_if_high(
                "short_words", 0.15, 0.05, min_words=30
            ),
            "has_sentences": vote_good_if_high(
                "sentence_ends", 0.02, 0.005, min_words=100
            ),
        },
        "repetition": {
            "no_stutter": vote_good_if_low("stutters", 0.1, 0.3, min_words=5),
            "varied_phrases": vote_good_if_low(
                "repeated_triples", 0.3, 0.6, min_words=10
            ),
            "rich_vocabulary": vote_good_if_high("richness", 0.8, 0.7, min_words=10),
            "no_stuffing": vote_good_if_low("commonest_word", 0.15, 0.3, min_words=30),
        },
    }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good row, and each labeller's per-class accuracy."""

    labellers: tuple[str, ...]
    good_share: float
    right_on_good: np.ndarray
    right_on_junk: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, votes: Column | str, labellers: Sequence[str]) -> Self:
        """Fit the model to the ``votes`` array column, running EM until convergence."""
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
        distinct_votes, counts = df.groupBy(votes).count().toArrow().columns
        patterns = np.asarray(distinct_votes.combine_chunks().flatten()).reshape(
            -1, len(labellers)
        )
        order = np.lexsort(patterns.T)
        patterns, counts = patterns[order], counts.to_numpy()[order]

        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            total_votes = weights @ (patterns != ABSTAIN) + _PRIOR_RIGHT + _PRIOR_WRONG
            return (weights @ (patterns == label) + _PRIOR_RIGHT) / total_votes

        # Each labeller detects only some kinds of junk, so junk votes start out heavily weighted.
        p_good = 0.99 * 0.1 ** (patterns == JUNK).sum(1)
        prev_p_good = np.inf
        while True:
            model = cls(
                tuple(labellers),
                (counts @ p_good + 1) / (counts.sum() + 2),
                estimate_accuracy(counts * p_good, GOOD),
                estimate_accuracy(counts * (1 - p_good), JUNK),
            )
            if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
                return model
            prior, good_weights, junk_weights = model._log_odds()
            evidence = (patterns == GOOD) @ good_weights + (
                patterns == JUNK
            ) @ junk_weights
            p_good, prev_p_good = _sigmoid(prior + evidence), p_good

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good, and the log-likelihood ratios of good and junk votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.right_on_good / (1 - self.right_on_junk)),
            np.log((1 - self.right_on_good) / self.right_on_junk),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        prior, good_weights, junk_weights = self._log_odds()
        weights = lit(
            np.column_stack(
                (junk_weights, np.zeros_like(junk_weights), good_weights)
            ).tolist()
        )
        evidence = zip_with(
            votes, weights, lambda label, label_weights: label_weights[label - JUNK]
        )
        return 1 / (1 + exp(-aggregate(evidence, lit(prior), lambda acc, x: acc + x)))
