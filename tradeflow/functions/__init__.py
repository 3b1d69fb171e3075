"""Column expressions shared by the operators."""

from tradeflow.functions.codes import cleaned_code, is_well_formed_code
from tradeflow.functions.pricing import round_cents, unit_price
from tradeflow.functions.sampling import batch_line_key, hash32, sample_by_key, threshold

__all__ = [
    "batch_line_key",
    "cleaned_code",
    "hash32",
    "is_well_formed_code",
    "round_cents",
    "sample_by_key",
    "threshold",
    "unit_price",
]
