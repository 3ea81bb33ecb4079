"""Learning, without labelled pairs, how much agreements between records count.

Every candidate pair is described by one level per field: ``MISSING``, ``EQUAL``, ``CLOSE`` or
``DIFFERENT``. Pairs of the same entity and chance pairs show these levels at
different rates. Expectation-maximisation estimates the rates of true pairs and their share from the
counts of all patterns; there are at most ``4 ** fields`` of them, which is all that
reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING, EQUAL, CLOSE, DIFFERENT = range(4)
# what is believed of true pairs before any data is seen, worth PRIOR_PAIRS pairs
PRIOR_RATES = {EQUAL: 0.85, CLOSE: 0.1, DIFFERENT: 0.05}
PRIOR_PAIRS = 20
LEAST = 1e-9


@dataclass
class PairModel:
    """Rates per field and level among true pairs and chance pairs, and the share of true pairs among all."""

    true_rates: list[dict]
    chance_rates: list[dict]
    share: float

    def likelihood(self, patterns: list[Column], chance_of_value: list[Column]) -> Column:
        """How likely a pair is true; an agreement on a rare value counts more than on a common one."""
        odds = F.lit(self.share / (1 - self.share))
        for level, chance, true, by_chance in zip(patterns, chance_of_value, self.true_rates, self.chance_rates):
            ratio = F.when(level == EQUAL, F.lit(true[EQUAL]) / chance)
            for other in (CLOSE, DIFFERENT):
                ratio = ratio.when(level == other, true[other] / by_chance[other])
            odds = odds * ratio.otherwise(1.0)
        return odds / (1 + odds)


def level(a: Column, b: Column, close: Column) -> Column:
    """How two values compare; blank values are missing."""
    return F.when((a == "") | (b == ""), MISSING).when(a == b, EQUAL).when(close, CLOSE).otherwise(DIFFERENT)


def learn(pairs: DataFrame, levels: list[str], equal_by_chance: list[float], all_pairs: int, rounds: int = 40) -> PairModel:
    """Fit a ``PairModel`` to candidate pairs.

    ``equal_by_chance`` gives for each field how often two random records
    agree. ``all_pairs`` counts all possible pairs; those that are no candidates are taken for chance pairs.
    """
    counts = [(tuple(r[c] for c in levels), r["count"]) for r in pairs.groupBy(*levels).count().collect()]
    all_pairs = max(all_pairs, 2)
    true = [dict(PRIOR_RATES) for _ in levels]
    chance = []
    for i, equal in enumerate(equal_by_chance):
        equal = min(max(equal, LEAST), 0.5)
        near = min(max(sum(n for p, n in counts if p[i] == CLOSE) / all_pairs, LEAST), 0.25)
        chance.append({EQUAL: equal, CLOSE: near, DIFFERENT: 1 - equal - near})
    share = min(0.5, PRIOR_PAIRS / (PRIOR_PAIRS + all_pairs))
    for _ in range(rounds):
        weights = []
        for pattern, n in counts:
            odds = reduce(lambda o, f: o * (true[f[0]][f[1]] / chance[f[0]][f[1]] if f[1] != MISSING else 1.0), enumerate(pattern), share / (1 - share))
            weights.append(n * odds / (1 + odds))
        share = min(0.5, max(LEAST, (sum(weights) + 1) / (all_pairs + 2)))
        for i, rates in enumerate(true):
            seen = {k: sum(w for (p, _), w in zip(counts, weights) if p[i] == k) + PRIOR_PAIRS * r for k, r in PRIOR_RATES.items()}
            total = sum(seen.values())
            rates.update({k: v / total for k, v in seen.items()})
    return PairModel(true, chance, share)
