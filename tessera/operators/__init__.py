"""Generic DataFrame operators used by the jobs: top-k per group, ties-kept maxima,
exact order statistics without a single-partition window, key diagnostics, profiling
and effective-dated history operations."""

from tessera.operators.ranking import keep_max, keep_max_per_group, top_k_per_group
from tessera.operators.quantiles import equal_count_buckets, value_positions

__all__ = ["keep_max", "keep_max_per_group", "top_k_per_group", "equal_count_buckets",
           "value_positions"]
