"""Expressions for monetary amounts, ratios, rounding and binning.

Two rounding modes are used. The analyses and gold tables round doubles half to even;
the SQL reports round exact quotients half away from zero.
"""


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS decimal(18, 2))"


def sum_money(amount: str) -> str:
    """Compute the exact sum of non-null amounts; 0 if there are none."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def nan_to_null(value: str) -> str:
    """Replace NaN with null in a double, since both represent a missing value."""
    return f"nanvl({value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; null when ``denominator`` is 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def percent(numerator: str, denominator: str) -> str:
    """Compute the unrounded percentage; null when ``denominator`` is 0."""
    return f"({safe_divide(numerator, denominator)} * 100)"


def round_even(value: str) -> str:
    """Round a double to two places by scaling, half to even. May differ from ``bround``."""
    return f"(rint(({value}) * 100) / 100)"


def round_quotient(dividend: str, divisor: str, places: int) -> str:
    """Round the exact quotient of decimals or integers to a decimal; null if the divisor is 0.

    Decimal division already rounds, so rounding again could push a value just below a tie upwards.
    Truncating the quotient to one extra decimal place avoids this double rounding. ``DIV`` would
    truncate in 64 bits and could overflow, so the remainder is subtracted before an exact division.
    """
    scaled = f"(CAST({dividend} AS decimal(28, 2)) * {10 ** (places + 1)})"
    divisor = f"nullif({divisor}, 0)"
    truncated = f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} AS decimal(32, 0))"
    return f"round({truncated} * 1E-{places + 1}BD, {places})"


def growth_pct(current: str, previous: str) -> str:
    """Round the exact percentage change to two places; null if ``previous`` is null or 0."""
    change = f"(({current}) - ({previous})) * 100"
    return f"CAST({round_quotient(change, previous, 2)} AS double)"


def quantile_bin(rank: str, count: int, num_bins: int) -> str:
    """Return the right-closed quantile bin for a rank from 1 to ``count``.

    This differs from ``ntile``: seven rows in five bins give 1, 1, 2, 3, 4, 5, 5.
    """
    span = max(count - 1, 1)
    return (
        f"CAST(greatest(1, ({num_bins} * ({rank} - 1) + {span - 1}) DIV {span}) AS int)"
    )


def ntile_bucket(position: str, count: int, num_buckets: int) -> str:
    """Return the ``ntile`` bucket for a 1-based position; the first buckets get the extra rows."""
    size, remainder = divmod(count, num_buckets)
    large_bucket_rows = remainder * (size + 1)
    large_bucket_index = f"({position} - 1) DIV {size + 1}"
    small_bucket_index = (
        f"{remainder} + ({position} - 1 - {large_bucket_rows}) DIV {max(size, 1)}"
    )
    return f"CAST(1 + if({position} <= {large_bucket_rows}, {large_bucket_index}, {small_bucket_index}) AS int)"
