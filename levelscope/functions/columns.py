"""Column expressions shared by the plans.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine difficulty classes in their declared order, easiest first.
DIFFICULTY_ORDER = [
    "Very Easy", "Easy", "Easy-Medium", "Medium", "Medium-Hard",
    "Hard", "Harder", "Expert", "Insane",
]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward minus infinity, for a positive ``b``.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the quotient is exact
    for magnitudes below 2^53.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_half_up_ratio(num: Column, den: Column) -> Column:
    """Exact ``round(num / den)`` to a whole number, halves up, for integer
    ``num`` and positive integer ``den``; NULL when ``den`` is 0 or NULL.

    Integer arithmetic avoids the float error that can flip a half.
    """
    n = num.cast("long")
    d = den.cast("long")
    return F.when(d > 0, floor_div(2 * n + d, 2 * d))


def concat_label(*cols: str | Column, sep: str = ",") -> Column:
    """Composite label; NULL in any part gives NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col_(c))
    return F.concat(*parts)


def trim_space(c: str | Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def list_tokens(c: str | Column, sentinel: str = "None") -> Column:
    """Tokens of a comma-separated list cell, trimmed, empty pieces dropped.

    A NULL cell or one equal to ``sentinel`` gives an empty array.
    """
    cell = col_(c)
    pieces = F.transform(F.split(cell, ","), lambda t: trim_space(t))
    kept = F.filter(pieces, lambda t: t != F.lit(""))
    return F.when(cell.isNull() | (cell == F.lit(sentinel)), F.array().cast("array<string>")) \
        .otherwise(kept)


def difficulty_position(c: str | Column) -> Column:
    """1-based place of a difficulty class in the declared order; NULL for other text."""
    pos = F.array_position(F.array(*[F.lit(x) for x in DIFFICULTY_ORDER]), col_(c))
    return F.when(pos > 0, pos.cast("int"))


def hits_view_formula(hits: str = "hits", hits2: str = "hits2") -> Column:
    """The stored view's hits formula ``hits + hits2 / 2`` (only hits2 halved)."""
    return F.col(hits).cast("double") + F.col(hits2).cast("double") / F.lit(2.0)


def hits_mean(hits: str = "hits", hits2: str = "hits2") -> Column:
    """The true mean of the two hit counts."""
    return (F.col(hits).cast("double") + F.col(hits2).cast("double")) / F.lit(2.0)


def md5_order_parts(seed: int, key: str | Column) -> list[Column]:
    """Three non-negative integers whose ascending order equals the text order
    of ``md5('<seed>:<key>')`` as lower-case hex (15 + 15 + 2 hex digits)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))
    return [
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"),
        F.conv(F.substring(digest, 16, 15), 16, 10).cast("long"),
        F.conv(F.substring(digest, 31, 2), 16, 10).cast("long"),
    ]
