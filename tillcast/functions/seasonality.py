"""Fourier terms for modelling seasonality.

The expressions are long and repetitive, so they are generated as SQL from column names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class Seasonality(NamedTuple):
    """A seasonal component with a ``period`` in days and a Fourier ``order`` (number of sine-cosine pairs)."""

    name: str
    period: float
    order: int


YEARLY = Seasonality("yearly", 365.25, 10)
WEEKLY = Seasonality("weekly", 7.0, 3)
DAILY = Seasonality("daily", 1.0, 4)
SEASONALITIES = (YEARLY, WEEKLY, DAILY)


def _angle(day: str, period: float) -> str:
    cycles = f"{day} / {float(period)}D"
    return f"(2 * pi() * ({cycles} - floor({cycles})))"


def _fourier_term_exprs(angle: str, order: int) -> list[str]:
    return [
        f"{trig_fn}({harmonic}D * {angle})"
        for harmonic in range(1, order + 1)
        for trig_fn in ("sin", "cos")
    ]


def season_angle(day: str, period: float) -> Column:
    """Return the phase angle, from 0 to 2 pi, of ``day`` (days since the Unix epoch) within its period."""
    return expr(_angle(day, period))


def fourier_terms(day: str, period: float, order: int) -> Column:
    """Return the Fourier terms [sin(x), cos(x), sin(2x), ...] for ``day`` (days since the Unix epoch)."""
    return expr(
        f"CAST(array({', '.join(_fourier_term_exprs(_angle(day, period), order))}) AS ARRAY<DOUBLE>)"
    )


def fourier_sum(weights: str, angle: str, order: int) -> Column:
    """Evaluate a Fourier series at a :func:`season_angle`, given an array of ``order`` coefficient pairs.

    The sum is unrolled so that it benefits from Spark's code generation.
    """
    return expr(
        " + ".join(
            f"get({weights}, {i}) * {term}"
            for i, term in enumerate(_fourier_term_exprs(angle, order))
        )
    )


def fourier_sums(weights: str, days: str, period: float) -> Column:
    """Evaluate a Fourier series for each element of ``days``, given a coefficient array of any even length.

    Spark interprets higher-order functions, so this is several times slower than :func:`fourier_sum`.
    """
    angle = f"(place DIV 2 + 1) * {_angle('day', period)}"
    terms = f"transform({weights}, (weight, place) -> weight * if(place % 2 = 0, sin({angle}), cos({angle})))"
    return expr(
        f"transform({days}, day -> aggregate({terms}, 0D, (total, term) -> total + term))"
    )
