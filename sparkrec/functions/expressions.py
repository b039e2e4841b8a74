"""Column expressions used across the library.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# The genre vocabulary of the catalog, in its canonical spelling.
GENRE_VOCABULARY = [
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX",
    "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
]

# The genre written for a movie that lists none.
NO_GENRES = "(no genres listed)"

# Micro-seconds value standing for a missing time: older than any real time.
MISSING_TIME_MICROS = -(1 << 58)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for a non-null rating on the half-star scale 0.5 .. 5.0."""
    r = col(rating)
    return r.isNotNull() & r.isin(*RATING_SCALE)


def time_key(ts: str | Column = "rated_at") -> Column:
    """Micro-seconds since the epoch, with a missing time as the oldest value."""
    return F.coalesce(F.unix_micros(col(ts)), F.lit(MISSING_TIME_MICROS))


def seeded_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A 64-bit hash of the columns under a seed and a per-stage salt.

    The value depends only on the row's content, never on partitioning, so
    every random draw built on it is reproducible.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[col(c) for c in cols])


def unit_uniform(seed: int, salt: str, *cols: str | Column) -> Column:
    """A reproducible pseudo-random double in [0, 1) derived from ``seeded_hash``."""
    h = seeded_hash(seed, salt, *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def round9(c: str | Column) -> Column:
    """Scores are compared after rounding to 9 decimals, so float noise never reorders."""
    return F.round(col(c), 9)


def clip(c: str | Column, low: float = 0.0, high: float = 5.0) -> Column:
    """Clip to [low, high]; a null stays null (``least``/``greatest`` alone would not)."""
    v = col(c)
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(v, F.lit(low)), F.lit(high)))


def standin_factor(id_col: str | Column, f: int, cluster: int | Column = 0) -> Column:
    """Fixed stand-in latent factor ``((id * (f + 3) + 5 c) mod 17 - 8) / 16``.

    Exact in binary floating point, so predictions that use it can be checked
    exactly.  ``cluster`` is the integer cluster number (0 for a single model).
    """
    cval = cluster if isinstance(cluster, Column) else F.lit(int(cluster))
    return ((col(id_col) * (f + 3) + cval * 5) % 17 - 8).cast("double") / 16.0


def standin_dot(user_col: str | Column, movie_col: str | Column, rank: int = 4,
                cluster: int | Column = 0) -> Column:
    """Dot product of the stand-in user and movie factors, unrolled over ``rank``."""
    total = None
    for f in range(rank):
        term = standin_factor(user_col, f, cluster) * standin_factor(movie_col, f, cluster)
        total = term if total is None else total + term
    return total


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y), F.lit(0.0),
                       lambda acc, v: acc + v)
