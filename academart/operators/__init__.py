"""DataFrame -> DataFrame building blocks shared by the cleaners and reports."""

from academart.operators.dedup import dedupe, keep_first
from academart.operators.aggregates import (
    conditional_rate,
    group_mean,
    group_mode,
    impute_median,
    with_deviation,
    with_group_mean,
)
from academart.operators.joins import impute_by_nearest_mode, lookup_key, null_safe_join
from academart.operators.numbering import with_sequence_id

__all__ = [
    "conditional_rate",
    "dedupe",
    "group_mean",
    "group_mode",
    "impute_by_nearest_mode",
    "impute_median",
    "keep_first",
    "lookup_key",
    "null_safe_join",
    "with_deviation",
    "with_group_mean",
    "with_sequence_id",
]
