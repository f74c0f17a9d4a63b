"""Apply billing restatements. Each change holds a complete charge record, so only the latest per charge applies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from meterline.operators.joins import join_lookup, stack
from meterline.sources.catalog import CHARGE_TYPES

CHARGE_KEY = ("account", "usage_date", "contract_number", "usage_type")


def get_latest_changes(changes: DataFrame, *value_columns: str) -> DataFrame:
    """Return ``change_id``, ``is_deleted`` and ``value_columns`` from the latest change to each charge."""
    latest_change = F.max(struct("change_id", "is_deleted", *value_columns)).alias(
        "last"
    )
    return changes.groupBy(*CHARGE_KEY).agg(latest_change).select(*CHARGE_KEY, "last.*")


def apply_changes(billing: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``billing``, replacing or removing all rows of each changed charge."""
    unchanged = join_lookup(
        billing, latest_changes.select(*CHARGE_KEY), CHARGE_KEY, "left_anti"
    )
    return stack(
        unchanged, latest_changes.filter(~col("is_deleted")).drop("is_deleted")
    )


def apply_restatements(billing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all ``changes`` to ``billing``. Restated rows use ``changed_at`` as their ``loaded_at``."""
    value_columns = [column for column in CHARGE_TYPES if column not in CHARGE_KEY]
    latest_changes = get_latest_changes(
        changes.withColumnRenamed("changed_at", "loaded_at"),
        *value_columns,
        "loaded_at",
    )
    return apply_changes(billing, latest_changes)
