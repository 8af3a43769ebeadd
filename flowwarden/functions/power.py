"""The Yeo-Johnson power transform (Yeo and Johnson, Biometrika 87(4), 2000)."""

from __future__ import annotations


def scaled_expm1_sql(log_value: str, exponent: str) -> str:
    """Return SQL for ``(exp(exponent * log_value) - 1) / exponent``, or its limit at exponent 0."""
    return (
        f"IF({exponent} = 0, {log_value}, expm1({exponent} * {log_value}) / {exponent})"
    )


def yeo_johnson_sql(value: str, exponent: str) -> str:
    """Return SQL for the monotonic Yeo-Johnson transform, used to reduce skewness. Exponent 1 is the identity."""
    positive = scaled_expm1_sql(f"log1p({value})", exponent)
    negative = scaled_expm1_sql(f"log1p(-{value})", f"(2 - {exponent})")
    return f"IF({value} >= 0, {positive}, -{negative})"
