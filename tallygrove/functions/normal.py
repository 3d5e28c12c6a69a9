"""Standard normal distribution functions missing from Spark SQL, accurate to nearly double precision."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, signum, when

from tallygrove.functions.numbers import evaluate_polynomial

_SQRT_TWO_PI = math.sqrt(2 * math.pi)

# Numerator and denominator coefficients of each rational approximation, constant term first.
# The tail area follows Hart (1968); the three quantile ranges follow Wichura (1988).
_TAIL_AREA_COEFFS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        0.0352624965998911,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        0.0883883476483184,
    ),
)
_CENTRAL_QUANTILE_COEFFS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_TAIL_QUANTILE_COEFFS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_QUANTILE_COEFFS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def _evaluate_rational(
    x: str, coefficients: tuple[tuple[float, ...], tuple[float, ...]]
) -> Column:
    numerator, denominator = coefficients
    return evaluate_polynomial(x, numerator) / evaluate_polynomial(x, denominator)


def normal_density(z: Column) -> Column:
    return exp(-0.5 * F.pow(z, 2)) / _SQRT_TWO_PI


def normal_cdf(column: str) -> Column:
    """Evaluate the standard normal CDF at each value of the named column."""
    z = col(column)
    # Clamp at 40 to avoid polynomial overflow; beyond that the tail area is 0 in double precision.
    tail = exp(-0.5 * F.pow(z, 2)) * _evaluate_rational(
        f"least(abs(`{column}`), 40)", _TAIL_AREA_COEFFS
    )
    return when(z > 0, 1 - tail).when(z <= 0, tail)


def normal_quantile(column: str) -> Column:
    """Evaluate the inverse CDF at each probability in the named column; null unless strictly between 0 and 1."""
    q = f"(`{column}` - 0.5D)"
    r = f"sqrt(-ln(least(`{column}`, 1 - `{column}`)))"
    central = expr(q) * _evaluate_rational(
        f"0.180625D - {q} * {q}", _CENTRAL_QUANTILE_COEFFS
    )
    near_tail = _evaluate_rational(f"{r} - 1.6D", _TAIL_QUANTILE_COEFFS)
    far_tail = _evaluate_rational(f"{r} - 5", _FAR_TAIL_QUANTILE_COEFFS)
    tail = when(expr(r) <= 5, near_tail).otherwise(far_tail)
    return when(F.abs(expr(q)) <= 0.425, central).otherwise(signum(expr(q)) * tail)
