"""Exact decimal arithmetic for money and rates.

Money is summed as decimals and rounded half up.  Ratios are computed on
integers scaled from the decimal operands, so the two-place result is the
exact half-up rounding of the true quotient (decimal division in Spark rounds
to six places first, which can round twice).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"
MONEY2 = "decimal(38,2)"
PRICE = "decimal(18,4)"
WHOLE = "decimal(38,0)"

# A plain decimal: optional minus, digits, optional point with up to four decimals.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{0,4})?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(col: Column | str) -> Column:
    """Round a decimal half up to two places, typed ``decimal(38,2)``."""
    return F.round(_c(col).cast(MONEY), 2).cast(MONEY2)


def parse_plain_decimal(col: Column | str, target: str = PRICE) -> Column:
    """Parse text that is a plain decimal; anything else (``2,10``, ``n/a``) is null."""
    c = _c(col)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(target))


def _scaled(col: Column, scale: int) -> Column:
    """The decimal ``col`` times ``10**scale`` as an exact whole number."""
    return (col.cast("decimal(38,%d)" % scale) * F.lit(10**scale)).cast(WHOLE)


def _floor_divide(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole decimals."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def half_up_ratio(
    numerator: Column | str,
    denominator: Column | str,
    numerator_scale: int = 0,
    denominator_scale: int = 0,
    factor: int = 1,
    places: int = 2,
) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``places``.

    ``numerator_scale`` and ``denominator_scale`` are the decimal places the
    operands carry (0 for counts, 2 for rounded money, 4 for raw money).  The
    result is null when the denominator is zero or null, typed ``decimal(38,places)``.
    """
    n = _scaled(_c(numerator), numerator_scale)
    d = _scaled(_c(denominator), denominator_scale)
    # 10^places * value = factor * 10^places * n * 10^ds / (d * 10^ns); add half and floor.
    top = (F.abs(n) * F.lit(factor * 10**places * 10**denominator_scale)).cast(WHOLE)
    bottom = (F.abs(d) * F.lit(10**numerator_scale)).cast(WHOLE)
    quotient = _floor_divide((top * 2 + bottom).cast(WHOLE), (bottom * 2).cast(WHOLE))
    sign = (F.signum(n) * F.signum(d)).cast(WHOLE)
    return F.when(d != 0, ((quotient * sign) / F.lit(10**places)).cast(f"decimal(38,{places})"))


def zero_if_null(col: Column | str, dtype: str = MONEY2) -> Column:
    """Replace a null aggregate with zero of ``dtype``."""
    return F.coalesce(_c(col), F.lit(0).cast(dtype))


def half_up_ratio_sql(
    numerator: str, denominator: str, numerator_scale: int = 0, denominator_scale: int = 0, factor: int = 1,
    places: int = 2,
) -> str:
    """DuckDB SQL text for :func:`half_up_ratio`, used by the reference queries in tests."""
    n = f"CAST(({numerator}) * {10**numerator_scale} AS HUGEINT)"
    d = f"CAST(({denominator}) * {10**denominator_scale} AS HUGEINT)"
    top = f"(abs({n}) * {factor * 10**places * 10**denominator_scale})"
    bottom = f"(abs({d}) * {10**numerator_scale})"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * {top} + {bottom}) // (2 * {bottom})) AS DECIMAL(38,0)) / {10**places} END::DECIMAL(38,{places})"
    )
