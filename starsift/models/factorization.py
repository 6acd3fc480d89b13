"""Fit non-negative user and business factors by alternating least squares (ALS).

MLlib's ALS needs all of an id's ratings in one task, and the most-rated business has too many. Here
the ratings stay partitioned in blocks, and each half-step sends a block the factors it needs, or
partial sums for a hot key. Initial factors depend only on the ids and the seed, so results are
reproducible, up to rounding, regardless of scale, partitioning or tuning.
"""

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.concurrency import once, run_concurrently
from starsift.models.least_squares import refit_rule
from starsift.models.ratings import index_ids
from starsift.operators.blocks import Blocks, in_tiles
from starsift.sources.scratch import materialize, release

# Checkpoint interval: at most this many iterations are recomputed after an executor is lost.
_ITERATIONS_PER_WRITE = 2


@dataclass(frozen=True)
class FactorizationConfig:
    """ALS hyperparameters. ``reg`` is weighted by each id's rating count (Zhou et al., 2008)."""

    rank: int = 10
    reg: float = 0.2
    iterations: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.reg, self.iterations) <= 0:
            raise ValueError(f"rank, reg and iterations must be positive: {self}")


DEFAULT_FACTORIZATION_CONFIG = FactorizationConfig()


class Factorizer:
    """Materialized training ratings that can be reused across fits; see :func:`prepared`."""

    def __init__(self, ratings: DataFrame, users: Blocks, businesses: Blocks):
        self.ratings = ratings
        self.users = users
        self.businesses = businesses
        self.index = once(lambda: materialize(index_ids(ratings)))
        self.size = once(ratings.count)

    def fit(self, config: FactorizationConfig) -> DataFrame:
        """Return the id index with each id's fitted ``factor``, as a materialized table."""
        _, businesses = run_concurrently(
            self.ratings.sparkSession,
            self.index,
            lambda: self._business_factors(config),
        )
        update_rule = refit_rule(config.rank, config.reg)
        business_messages = self.businesses.send(update_rule, businesses)
        users = self.users.receive_into(
            update_rule, business_messages, self._indexed("user")
        )
        factors = users.union(businesses).withColumnsRenamed(
            {"node": "id", "state": "factor"}
        )
        fitted = materialize(factors)
        release(businesses)
        return fitted

    def _indexed(self, kind: str) -> DataFrame:
        return (
            self.index().filter(F.col("kind") == kind).withColumnRenamed("id", "node")
        )

    def _business_factors(self, config: FactorizationConfig) -> DataFrame:
        """Run ALS and return the materialized business index rows with their final ``state``."""
        update_rule = refit_rule(config.rank, config.reg)
        hashes = [
            F.hash("node", F.lit(config.seed), F.lit(i)) for i in range(config.rank)
        ]
        initial_factor = F.array(*[hash_value / 2**32 + 0.5 for hash_value in hashes])
        user_messages = self.users.start(update_rule, initial_factor)
        checkpoints = []
        for remaining in reversed(range(1, config.iterations)):
            if remaining % _ITERATIONS_PER_WRITE == 0:
                businesses = materialize(
                    self.businesses.receive(update_rule, user_messages)
                )
                release(*checkpoints)
                checkpoints = [businesses]
                business_messages = self.businesses.send(update_rule, businesses)
            else:
                business_messages = self.businesses.relay(update_rule, user_messages)
            user_messages = self.users.relay(update_rule, business_messages)
        business_index = self._indexed("business")
        businesses = materialize(
            self.businesses.receive_into(update_rule, user_messages, business_index)
        )
        release(*checkpoints)
        return businesses


@contextlib.contextmanager
def prepared(ratings: DataFrame) -> Iterator[Factorizer]:
    """Materialize the ratings and partition them once per side, so fits shuffle only factors."""
    materialized = materialize(ratings.select("user_id", "business_id", "stars"))
    edges = materialized.selectExpr(
        "user_id AS source", "business_id AS target", "stars", "1D AS times"
    )
    with contextlib.ExitStack() as stack:
        stack.callback(release, materialized)
        yield Factorizer(materialized, *stack.enter_context(in_tiles(edges)))
