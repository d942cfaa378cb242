"""Estimate the accuracy of labelling rules from their agreement alone (Dawid and Skene, 1979)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

BAD, ABSTAIN, GOOD = 0, 1, 2
VOTES = (BAD, ABSTAIN, GOOD)

# Prior probabilities of a rule's votes given a bad and a good document. The prior makes the two
# classes identifiable, and keeps them distinct even if the corpus contains only one of them.
_PRIOR_VOTE_PROBS = ((0.5, 0.2, 0.3), (0.005, 0.095, 0.9))
_PRIOR_GOOD_PROB = 0.8

VotePattern = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and the vote probabilities ``chances[rule][is_good][vote]``."""

    good_share: float
    chances: Sequence[Sequence[Sequence[float]]]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule: int) -> list[float]:
        """Return the log-likelihood ratio (good vs. bad) of each of a rule's possible votes."""
        return [math.log(p_good / p_bad) for p_bad, p_good in zip(*self.chances[rule])]

    def posterior(self, pattern: VotePattern) -> float:
        """Return the probability that a document with this vote pattern is good."""
        log_likelihood_ratio = sum(
            self.evidence(rule)[vote] for rule, vote in enumerate(pattern)
        )
        return 1 / (1 + math.exp(-self.prior_log_odds - log_likelihood_ratio))

    def accuracy(self, rule: int) -> float:
        """Return a rule's estimated accuracy, excluding abstentions."""
        given_bad, given_good = self.chances[rule]
        p_correct = (1 - self.good_share) * given_bad[
            BAD
        ] + self.good_share * given_good[GOOD]
        p_incorrect = (1 - self.good_share) * given_bad[
            GOOD
        ] + self.good_share * given_good[BAD]
        return p_correct / (p_correct + p_incorrect)


def fit_label_model(
    pattern_counts: Mapping[VotePattern, int],
    num_rules: int,
    prior_fraction: float = 0.01,
    tolerance: float = 1e-7,
    max_iterations: int = 10_000,
) -> LabelModel:
    """Fit the model to document counts per vote pattern using expectation-maximisation.

    In each class, the prior is weighted as ``prior_fraction`` of all documents, with a minimum of
    ten. Raises ``RuntimeError`` if the posteriors have not converged after ``max_iterations``.
    """
    prior_weight = max(10, prior_fraction * sum(pattern_counts.values()))
    model = LabelModel(_PRIOR_GOOD_PROB, [_PRIOR_VOTE_PROBS] * num_rules)
    posteriors = {
        pattern: model.posterior(pattern) for pattern in sorted(pattern_counts)
    }
    for _ in range(max_iterations):
        model = _maximisation_step(pattern_counts, posteriors, num_rules, prior_weight)
        previous, posteriors = posteriors, {p: model.posterior(p) for p in posteriors}
        if all(
            abs(posteriors[pattern] - previous[pattern]) < tolerance
            for pattern in previous
        ):
            return model
    raise RuntimeError(
        f"the label model has not settled after {max_iterations} iterations"
    )


def _maximisation_step(
    pattern_counts: Mapping[VotePattern, int],
    posteriors: Mapping[VotePattern, float],
    num_rules: int,
    prior_weight: float,
) -> LabelModel:
    vote_counts = [
        [[prior_weight * p for p in probs] for probs in _PRIOR_VOTE_PROBS]
        for _ in range(num_rules)
    ]
    for pattern, p_good in posteriors.items():
        for rule_counts, vote in zip(vote_counts, pattern):
            rule_counts[False][vote] += pattern_counts[pattern] * (1 - p_good)
            rule_counts[True][vote] += pattern_counts[pattern] * p_good
    expected_good = sum(
        pattern_counts[pattern] * p_good for pattern, p_good in posteriors.items()
    )
    return LabelModel(
        (expected_good + prior_weight * _PRIOR_GOOD_PROB)
        / (sum(pattern_counts.values()) + prior_weight),
        [
            [[count / sum(counts) for count in counts] for counts in rule_counts]
            for rule_counts in vote_counts
        ],
    )
