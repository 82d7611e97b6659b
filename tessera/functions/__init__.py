"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
run inside whole-stage code generation; none is a Python UDF."""

from tessera.functions.text import (
    id_list, is_none_text, leading_decimal, leading_int, none_to_null, title_words,
)
from tessera.functions.numeric import half_up, pct_half_up, ratio_half_up, ratio_half_even
from tessera.functions.dates import shift_years, period_start

__all__ = [
    "id_list", "is_none_text", "leading_decimal", "leading_int", "none_to_null", "title_words",
    "half_up", "pct_half_up", "ratio_half_up", "ratio_half_even", "shift_years", "period_start",
]
