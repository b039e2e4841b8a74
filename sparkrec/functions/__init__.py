"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from sparkrec.functions.expressions import (
    GENRE_VOCABULARY,
    NO_GENRES,
    RATING_SCALE,
    clip,
    is_valid_rating,
    round9,
    seeded_hash,
    standin_dot,
    standin_factor,
    time_key,
)

__all__ = [
    "GENRE_VOCABULARY",
    "NO_GENRES",
    "RATING_SCALE",
    "clip",
    "is_valid_rating",
    "round9",
    "seeded_hash",
    "standin_dot",
    "standin_factor",
    "time_key",
]
