"""SQL expressions for sales line amounts and exact monetary arithmetic.

Money stays decimal throughout: sums of doubles depend on row order, which could change rankings.
"""

REVENUE = "(net_price * quantity)"
COST = "(unit_cost * quantity)"
MARGIN = "((net_price - unit_cost) * quantity)"


def cast_money(amount: str) -> str:
    return f"cast({amount} as decimal(38,4))"


def to_fixed_point(amount: str) -> str:
    """Convert an amount to a bigint scaled by 10,000, which is as exact as a decimal and much faster."""
    return f"bigint({cast_money(amount)} * 10000)"


def total(amount: str) -> str:
    """Sum the non-null amounts; null if there are none."""
    return cast_money(f"sum({amount})")


def sum_or_zero(amount: str) -> str:
    return cast_money(f"coalesce(sum({amount}), 0)")


def growth_rate(amount: str, previous_amount: str) -> str:
    """Compute the change relative to the absolute previous amount; null if the previous amount is zero."""
    return f"try_divide(double({amount} - {previous_amount}), double(abs({previous_amount})))"


def rounded_quotient(
    dividend: str, divisor: str, scale: int, precision: int = 38
) -> str:
    """Compute the exact quotient, rounded half away from zero; null if the divisor is zero.

    High-precision decimal division already rounds to six places, and double rounding turns 0.004999996 into
    0.01. Subtracting the remainder first truncates the quotient to ``scale + 1`` places, which rounds correctly.
    Sufficiently small amounts are truncated with fixed-point integer division instead.
    """
    scale_factor = 10 ** (scale + 1)
    numerator = f"({cast_money(dividend)} * {scale_factor})"
    denominator = f"nullif({cast_money(divisor)}, 0)"
    decimal_quotient = (
        f"({numerator} - {numerator} % {denominator}) / {denominator} / {scale_factor}"
    )
    fits_bigint = " and ".join(
        f"abs({cast_money(amount)}) < {10 ** (13 - scale)}"
        for amount in (dividend, divisor)
    )
    fixed_point_quotient = f"({to_fixed_point(dividend)} * {scale_factor} div nullif({to_fixed_point(divisor)}, 0)) * 1e-{scale + 1}BD"
    fast_path, fallback = (
        f"cast(round({quotient}, {scale}) as decimal({precision},{scale}))"
        for quotient in (fixed_point_quotient, decimal_quotient)
    )
    return f"if({fits_bigint}, {fast_path}, {fallback})"
