"""Shared column expressions."""

from stockflow.functions.columns import (
    id_suffix,
    is_blank,
    month_key,
    padded_id,
    row_text,
    tolerant_ceil,
    whole_days,
    z_value,
)

__all__ = ["id_suffix", "is_blank", "month_key", "padded_id", "row_text", "tolerant_ceil", "whole_days", "z_value"]
