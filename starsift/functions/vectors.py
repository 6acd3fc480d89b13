"""Vector arithmetic on columns of equal-length arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two vectors."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def l2_normalize(vector: str) -> Column:
    """Scale the vector to unit L2 norm. The zero vector is returned unchanged."""

    def divide_by_norm(squared_norm: Column) -> Column:
        norm = F.when(squared_norm > 0, F.sqrt(squared_norm)).otherwise(1.0)
        return F.transform(vector, lambda x: x / norm)

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)
