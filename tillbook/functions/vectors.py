"""Operations on small vectors stored as arrays of doubles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(vector: Column | str) -> Column:
    """Sum the elements of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return total(F.zip_with(a, b, lambda x, y: x * y))


def distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    difference = F.zip_with(a, b, lambda x, y: x - y)
    return F.sqrt(dot(difference, difference))


def vector_sum(vector: Column | str, length: int) -> Column:
    """Aggregate vectors of the given length into their element-wise sum."""
    return F.array(*(F.sum(F.get(vector, i)) for i in range(length)))


def cross_products(rows: Sequence[str], columns: Sequence[str]) -> Column:
    """Aggregate the cross-product matrix, which is sufficient for a least-squares fit."""
    return F.array(
        *(F.array(*(F.sum(F.col(a) * F.col(b)) for b in columns)) for a in rows)
    )
