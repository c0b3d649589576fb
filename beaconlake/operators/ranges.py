"""Range predicates that let a file scan skip data outside a set of ids."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64


def build_range_filter(
    keys_df: DataFrame, col_name: str, bounds: tuple | None = None
) -> Column:
    """Build a range predicate that covers every non-null value of `col_name` in `keys_df`.

    With a single range, one old id would widen the scan to the full history. Instead, the id span
    is split into `MAX_RANGES` buckets, and each non-empty bucket contributes its own min/max range.
    Pass `bounds` if the overall min and max are already known. Nearly adjacent ranges are merged,
    since a long predicate is slow to plan and evaluate.
    """
    id_col = F.col(col_name)
    min_id, max_id = bounds or keys_df.agg(F.min(id_col), F.max(id_col)).first()
    if not isinstance(min_id, int) or max_id - min_id < MAX_RANGES:
        return id_col.between(min_id, max_id)
    bucket_width = (max_id - min_id) // (MAX_RANGES - 1) + 1
    bucket = F.call_function("div", id_col, F.lit(bucket_width))
    buckets_df = (
        keys_df.filter(id_col.isNotNull())
        .groupBy(bucket)
        .agg(F.min(id_col), F.max(id_col))
    )
    ranges = []
    for _, start, end in sorted(buckets_df.collect()):
        should_merge = ranges and start - ranges[-1][1] <= 1 + bucket_width // 8
        ranges.append((ranges.pop()[0] if should_merge else start, end))
    return reduce(or_, (id_col.between(start, end) for start, end in ranges))
