"""Pro rata allocation of monetary amounts, with shares that sum exactly to the original amount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from meterline.functions.amounts import MONEY, Ratio
from meterline.operators.ordered import add_running_totals


def allocate(df: DataFrame, group_cols: Sequence[str], tie_break_col: str) -> DataFrame:
    """Add each row's ``share`` of its group's ``amount``, in proportion to ``weight / total_weight``.

    Uses the largest remainder method: shares are rounded toward zero, then the rows with the largest remainders each
    get one of the leftover cents. Ties are broken by ``tie_break_col``. Weights must be positive.
    """
    total_cents = F.abs("amount") * 100
    quota = Ratio.of(total_cents * col("weight"), col("total_weight"))
    floored = df.withColumns(
        {"_cents": quota.truncated().cast("decimal(38,0)"), "_rest": quota.remainder()}
    )
    order_by = [desc("_rest"), tie_break_col]
    ranked = add_running_totals(
        floored, group_cols, order_by, {"_rank": lit(1), "_given": col("_cents")}
    )
    cents = col("_cents") + (col("_rank") <= total_cents - col("_given_total")).cast(
        "int"
    )
    share = when(col("amount") < 0, -cents).otherwise(cents) / 100
    return ranked.select(*df.columns, share.cast(MONEY).alias("share"))
