"""Column expressions for small arrays, such as a single squad or season."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    get,
    lit,
    sequence,
    sort_array,
    transform,
)

from touchline.rules import Quota


def array_sum(integers: Column | str) -> Column:
    return aggregate(integers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def comma_joined(values: Column) -> Column:
    """Join the non-null values into a comma-separated string, preserving order."""
    return array_join(values.cast("array<string>"), ",")


def array_distinct_by(records: Column, field: str) -> Column:
    """Deduplicate an array of structs sorted by ``field``, keeping the first for each value.

    ``records`` is evaluated once per element, so pass a column reference rather than an expensive expression.
    """
    return F.filter(
        records, lambda record, i: ~record[field].eqNullSafe(get(records, i - 1)[field])
    )


def run_end_positions(sorted_values: Column | str) -> Column:
    """Return the last 1-based position of each distinct value in a sorted array. Nulls must be last and are skipped.

    As in :func:`array_distinct_by`, pass a column reference rather than an expensive expression.
    """
    positions = sequence(lit(1), F.size(sorted_values))
    return F.filter(
        positions,
        lambda pos: ~get(sorted_values, pos - 1).eqNullSafe(get(sorted_values, pos)),
    )


def items_at(items: Column | str, positions: Column | str) -> Column:
    """Return the items at the given 1-based positions."""
    return transform(positions, lambda pos: get(items, pos - 1))


def select_top_with_quotas(
    candidates: Mapping[str, Column], quotas: Mapping[str, Quota], size: int
) -> Column:
    """Select the top ``size`` items subject to per-category quotas.

    ``candidates`` maps each category to an array sorted in ascending order, where lower is better.
    Each category's minimum is filled first, as far as its candidates allow. The remaining slots go
    to the best remaining items, up to each category's maximum.
    """
    if sum(quota.minimum for quota in quotas.values()) > size:
        raise ValueError(
            f"The minimums of {dict(quotas)} do not fit into {size} places."
        )
    required = [
        F.slice(candidates[name], 1, minimum) for name, (minimum, _) in quotas.items()
    ]
    optional = [
        F.slice(candidates[name], minimum + 1, maximum - minimum)
        for name, (minimum, maximum) in quotas.items()
    ]
    return F.slice(concat(*required, sort_array(concat(*optional))), 1, size)
