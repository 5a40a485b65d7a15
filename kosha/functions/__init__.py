"""Column expressions shared by the operators."""

from kosha.functions.numeric import (
    RISK_FREE, SQRT_252, TRADING_DAYS, half_away, nan_to_null, pct, ratio, strip_ws,
)

__all__ = ["RISK_FREE", "SQRT_252", "TRADING_DAYS", "half_away", "nan_to_null", "pct", "ratio", "strip_ws"]
