"""Deterministic train/test splits based on a hash of each row's key.

``randomSplit`` depends on the partitioning even with a fixed seed. Here a row's split depends only
on its key and the seed, so it is reproducible across runs and clusters, and duplicate rows can
never leak between the training and test sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 100


@dataclass(frozen=True)
class Split:
    """Hashes rows into 100 buckets by ``key``; the first ``train_share`` form the training set."""

    key: str = "review_id"
    seed: int = 42
    train_share: float = 0.8

    def __post_init__(self) -> None:
        buckets = self.train_share * _NUM_BUCKETS
        if not 0 <= buckets <= _NUM_BUCKETS or abs(buckets - round(buckets)) > 1e-9:
            raise ValueError(
                f"train_share must be a whole percentage, not {self.train_share}"
            )

    def lot(self) -> Column:
        """Return the bucket (0-99) from the MD5 of ``<seed>:<key>``. A null key counts as empty."""
        digest = F.md5(
            F.concat(F.lit(f"{self.seed}:"), F.coalesce(self.key, F.lit("")))
        )
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % _NUM_BUCKETS

    def trains(self) -> Column:
        """Return a predicate that is true for training rows."""
        return self.lot() < round(self.train_share * _NUM_BUCKETS)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the columns ``lot`` (the hash bucket) and ``split`` (``train`` or ``test``)."""
        split_label = F.when(self.trains(), "train").otherwise("test")
        return df.withColumns({"lot": self.lot(), "split": split_label})

    def train_test(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets."""
        is_train = self.trains()
        return df.filter(is_train), df.filter(~is_train)

    def fit_validation(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the training set in the same ratio into fit and validation sets for tuning."""
        is_fit = self.lot() < round(self.train_share**2 * _NUM_BUCKETS)
        return df.filter(is_fit), df.filter(self.trains() & ~is_fit)


DEFAULT_SPLIT = Split()
