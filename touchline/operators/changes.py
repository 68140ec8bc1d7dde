"""Change detection between incoming and stored rows, for incremental writes and change reporting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from touchline.operators.joins import join_null_safe

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def detect_changed_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    columns_by_label: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the ``incoming`` rows that are new or differ from ``stored``, with the change type in ``change``.

    A new key is labelled ``inserted``. Other rows get the first label in ``columns_by_label`` whose
    columns differ, using null-safe comparison. Both inputs must have one row per key.
    """
    compared_columns = [name for names in columns_by_label.values() for name in names]
    previous = stored.select(*keys, struct(*compared_columns).alias("_before"))
    change_type = when(col("_before").isNull(), INSERTED)
    for label, names in columns_by_label.items():
        change_type = change_type.when(
            struct(*names) != struct(*[f"_before.{name}" for name in names]), label
        )
    labelled = join_null_safe(incoming, previous, keys, "left").withColumn(
        "change", change_type
    )
    return labelled.where(col("change").isNotNull()).drop("_before")
