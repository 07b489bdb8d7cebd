"""Linear algebra on columns, for solving a small linear system per row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

Vector = Sequence[Column]
Matrix = Sequence[Vector]


def dot(left: Vector, right: Sequence[Column | float]) -> Column:
    """Return the dot product of two vectors."""
    first, *rest = (a * b for a, b in zip(left, right, strict=True))
    return sum(rest, first)


def determinant(matrix: Matrix) -> Column:
    """Compute the determinant by cofactor expansion. Suitable for matrices up to about 4x4."""
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = [
        determinant([[*row[:i], *row[i + 1 :]] for row in other_rows])
        for i in range(len(first_row))
    ]
    return dot(
        first_row, [-minor if i % 2 else minor for i, minor in enumerate(minors)]
    )


def solve(matrix: Matrix, rhs: Vector) -> list[Column]:
    """Solve ``matrix @ x = rhs`` by Cramer's rule, returning nulls if the matrix is singular."""
    det = determinant(matrix)
    return [
        try_divide(
            determinant([[*row[:i], b, *row[i + 1 :]] for row, b in zip(matrix, rhs)]),
            det,
        )
        for i in range(len(rhs))
    ]
