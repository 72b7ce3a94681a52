"""Hyperparameter ranges, reproducible sampling, and search budgets."""

import math
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

TRIALS_ENV_VAR = "FOLDCAST_TRIALS"


@dataclass(frozen=True)
class ParamRange:
    """The inclusive range of one hyperparameter. Integer bounds produce integer values."""

    low: float
    high: float
    logarithmic: bool = False

    def at(self, quantile: float) -> float:
        """Return the value at the given quantile of the range, for 0 <= quantile < 1."""
        if isinstance(self.low, int) and isinstance(self.high, int):
            return self.low + math.floor(quantile * (self.high - self.low + 1))
        if self.logarithmic:
            return self.low * (self.high / self.low) ** quantile
        return self.low + quantile * (self.high - self.low)


def sample_hyperparameters(
    space: Mapping[str, ParamRange], num_trials: int, seed: int
) -> list[dict[str, float]]:
    """Sample hyperparameters for each trial using Latin hypercube sampling.

    Each range is split into ``num_trials`` strata and each stratum is sampled once, so even a short
    search covers every range. Samples do not depend on results, so trials can run in parallel.
    """
    if num_trials < 1:
        raise ValueError("A search needs at least one trial")
    rng = np.random.default_rng(seed % 2**64)
    quantiles = {
        name: (rng.permutation(num_trials) + rng.random(num_trials)) / num_trials
        for name in space
    }
    return [
        {
            name: param_range.at(float(quantiles[name][trial]))
            for name, param_range in space.items()
        }
        for trial in range(num_trials)
    ]


def best_score_index(scores: Sequence[float | None]) -> int:
    """Return the index of the highest score, or the first if tied. None and NaN rank last."""
    filled_scores = [
        -math.inf if score is None or math.isnan(score) else score for score in scores
    ]
    return filled_scores.index(max(filled_scores))


def mean_and_stddev(
    scores: Sequence[float | None],
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of the scores, ignoring None."""
    valid_scores = [score for score in scores if score is not None]
    return (
        (float(np.mean(valid_scores)), float(np.std(valid_scores)))
        if valid_scores
        else (None, None)
    )


@dataclass(frozen=True)
class Effort:
    """Search budget, training limits and model capacity for each model family.

    During tree tuning, a fit stops early once a tree improves the validation error by a fraction
    below ``tree_tolerance``; ``tree_patience`` applies to fits that instead stop after that many
    trees without improvement. When only the best configuration is needed, one that loses on each
    of ``race_folds`` folds is pruned; 0 evaluates every configuration on every fold. The best ones
    are then refitted with enough trees for their learning rates to sum to ``min_total_rate``. A
    total of 2 leaves about 2% of the squared error that the trees can explain.

    The other families fit a curve with ``knots`` knots to each numeric feature, jointly with the
    ``own_levels`` most frequent levels of each categorical feature; effects for the remaining
    levels are fitted afterwards. Pairwise interactions add up to ``interaction_slots`` coefficients.
    """

    tree_trials: int = 100
    tree_folds: int = 10
    race_folds: int = 0
    max_trees: int = 1000
    tree_tolerance: float = 0.01
    tree_patience: int = 100
    min_total_rate: float = 2.0
    bag_trials: int = 30
    kfold_trials: int = 20
    network_trials: int = 20
    max_epochs: int = 150
    epoch_patience: int = 30
    batch_size: int = 256
    knots: int = 12
    own_levels: int = 32
    interaction_slots: int = 100

    def with_trials(self, num_trials: int) -> Self:
        """Return a copy with ``num_trials`` tree and network trials, and tree trial pruning on."""
        return replace(
            self, tree_trials=num_trials, network_trials=num_trials, race_folds=3
        )


# The full search. Its 2,000 boosting fits dominate the cost.
THOROUGH = Effort()

# These presets run fewer trials but keep the same training limits for each model.
STANDARD = THOROUGH.with_trials(10)
QUICK = THOROUGH.with_trials(2)


def default_effort() -> Effort:
    """Return the full search preset, with the trial count from ``FOLDCAST_TRIALS`` if it is set."""
    num_trials = os.environ.get(TRIALS_ENV_VAR)
    return THOROUGH.with_trials(int(num_trials)) if num_trials else THOROUGH
