"""SCD2 histories that detect changes by comparing column values instead of update timestamps.

The dimensions rely on source timestamps: they miss changes with a null or stale timestamp, create
a version when only the timestamp changes, and never detect deletes. These histories avoid those
problems, but can only date a change to the batch it arrived in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, when

from tillhouse.entities import CUSTOMERS, Entity
from tillhouse.functions.times import lookup_timestamp
from tillhouse.history.versions import state_changes
from tillhouse.operators.changes import change_type
from tillhouse.operators.scd2 import derive_valid_to, with_valid_to_as_string
from tillhouse.sources.feeds import Feeds


def build_content_history(
    feeds: Feeds, entity: Entity, tracked: Sequence[str]
) -> DataFrame:
    """Build one SCD2 version per range of consecutive batches with unchanged ``tracked`` columns.

    A version is valid from the close of batch ``from_batch`` until the close of the batch that
    ended it. Its ``end_reason`` is ``changed``, ``deleted`` or ``open``.
    """
    closed_at = lookup_timestamp(feeds.closing_times([entity]), "batch_no")
    changes_df = state_changes(feeds, entity, tracked).filter(change_type().isNotNull())
    key_window = Window.partitionBy(entity.key).orderBy("batch_no")
    change_reason = when(col("after").isNull(), "deleted").otherwise("changed")
    validity_cols = {
        "from_batch": col("batch_no"),
        "valid_from": closed_at,
        "valid_to": derive_valid_to(lead(closed_at).over(key_window)),
        "end_reason": lead(change_reason, 1, "open").over(key_window),
    }
    versions_df = changes_df.withColumns(validity_cols).filter(col("after").isNotNull())
    return versions_df.select(entity.key, "after.*", *validity_cols)


def customer_history_by_content(
    spark: SparkSession,
    source: str,
    tracked: Sequence[str] = (
        "email",
        "phone",
        "city",
        "province",
        "country",
        "is_active",
    ),
) -> DataFrame:
    """Return an SCD2 customer history of value changes and deletes, ignoring update timestamps."""
    return with_valid_to_as_string(
        build_content_history(Feeds(spark, source), CUSTOMERS, tracked)
    )
