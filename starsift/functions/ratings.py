"""Column expressions that derive review sentiment from star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import explode_records

# The highest rating that still counts as negative.
NEUTRAL_STARS = 3.0
# The two entity types that a rating references.
ENTITY_KINDS = ("user", "business")


def is_positive(stars_col: str = "stars", threshold: float = NEUTRAL_STARS) -> Column:
    """Return whether the rating is above the threshold, or null for a null rating."""
    return F.col(stars_col) > threshold


def sentiment_label(
    stars_col: str = "stars", threshold: float = NEUTRAL_STARS
) -> Column:
    """Return 1.0 for a positive rating, 0.0 for a negative rating and null for a null rating."""
    return is_positive(stars_col, threshold).cast("double")


def polarity(stars_col: str = "stars") -> Column:
    """Return ``positive`` or ``negative``, or null for a null rating."""
    positive = is_positive(stars_col)
    return F.when(positive, "positive").when(~positive, "negative")


def explode_entity_ids() -> Column:
    """Explode each review into two ``(kind, id)`` rows: its ``user`` and its ``business``."""
    return explode_records(
        {"kind": kind, "id": F.col(f"{kind}_id")} for kind in ENTITY_KINDS
    )
