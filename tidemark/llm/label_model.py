"""Estimate each rule's accuracy without labels by fitting a Dawid-Skene model with expectation-maximisation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors and their weight as a pseudo-count of documents. A rule is expected to pass nearly all good documents, but to
# catch only the kinds of bad documents it targets.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.4
PRIOR_WEIGHT = 20
MAX_ITERATIONS, TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def vote_weights(self) -> list[dict[int, float]]:
        """For each rule, the contribution of each vote to the log-odds that a document is good."""
        return [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def probabilities(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        """Return the posterior probability that a document is good for each vote pattern."""
        weights = self.vote_weights
        logits = (
            self.prior_log_odds + sum(rule[vote] for rule, vote in zip(weights, votes))
            for votes in patterns
        )
        return [(1 + math.tanh(logit / 2)) / 2 for logit in logits]

    def distance(self, other: "LabelModel") -> float:
        """Return the maximum absolute difference between the two models' parameters."""
        params, other_params = (
            (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
            for model in (self, other)
        )
        return max(abs(a - b) for a, b in zip(params, other_params))


def _smoothed_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + prior * PRIOR_WEIGHT) / (hits + misses + PRIOR_WEIGHT)


def _estimate_accuracies(
    patterns: Sequence[Sequence[int]],
    doc_counts: list[float],
    true_label: int,
    prior: float,
) -> list[float]:
    """Estimate each rule's smoothed accuracy on `true_label`, weighting by `doc_counts` and ignoring abstentions."""

    def count_votes(rule_votes: Sequence[int], label: int) -> float:
        return sum(
            count for vote, count in zip(rule_votes, doc_counts) if vote == label
        )

    return [
        _smoothed_rate(
            count_votes(votes, true_label), count_votes(votes, -true_label), prior
        )
        for votes in zip(*patterns)
    ]


def fit_label_model(counts: Mapping[tuple[int, ...], int], n_rules: int) -> LabelModel:
    """Fit the model to the document count of each vote pattern, returning the prior if `counts` is empty.

    Each rule is constrained to be no worse than chance, which prevents label switching between good and bad.
    """
    patterns = sorted(counts)
    model = LabelModel(
        PRIOR_GOOD_SHARE, (PRIOR_ON_GOOD,) * n_rules, (PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(MAX_ITERATIONS if patterns else 0):
        good_counts = [
            counts[votes] * probability
            for votes, probability in zip(patterns, model.probabilities(patterns))
        ]
        bad_counts = [
            counts[votes] - n_good for votes, n_good in zip(patterns, good_counts)
        ]
        on_good = _estimate_accuracies(patterns, good_counts, GOOD, PRIOR_ON_GOOD)
        on_bad = map(
            max,
            _estimate_accuracies(patterns, bad_counts, BAD, PRIOR_ON_BAD),
            (1 - accuracy for accuracy in on_good),
        )
        previous = model
        model = LabelModel(
            _smoothed_rate(sum(good_counts), sum(bad_counts), PRIOR_GOOD_SHARE),
            tuple(on_good),
            tuple(on_bad),
        )
        if model.distance(previous) < TOLERANCE:
            break
    return model
