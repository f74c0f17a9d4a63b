"""Test that operators that split skewed groups across partitions match the single-partition result."""

from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from meterline.operators.allocation import allocate
from meterline.operators.joins import join_lookup
from meterline.operators.ordered import (
    top_n_per_group,
    concat_lines_per_group,
    add_running_totals,
)
from meterline.operators.pricing import PriceList
from meterline.session import configured
from tests.support.compare import assert_same_rows
from tests.support.plans import (
    LARGE_DATA_SETTINGS,
    SKEWED_DATA_SETTINGS,
    get_final_plan,
)


@pytest.fixture
def groups():
    """Return ordered amounts by group. Two groups, one with a null key, are large enough to span partitions."""
    rng = Random(1)
    sizes = {
        "hot": 900,
        None: 500,
        **{f"g{index}": rng.randint(1, 9) for index in range(40)},
    }
    return {
        group: [rng.randint(-5, 5) for _ in range(size)]
        for group, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    data = [
        (group, position, amount)
        for group, amounts in groups.items()
        for position, amount in enumerate(amounts)
    ]
    Random(2).shuffle(data)
    with configured(spark, LARGE_DATA_SETTINGS):
        yield spark.createDataFrame(data, "group string, place int, amount int")


def test_running_totals_accumulate_across_partitions(rows, groups):
    expected = [
        {
            "group": group,
            "place": position,
            "amount": amounts[position],
            "sum": running_total,
            "sum_total": sum(amounts),
        }
        for group, amounts in groups.items()
        for position, running_total in enumerate(accumulate(amounts))
    ]
    assert_same_rows(
        add_running_totals(rows, ["group"], ["place"], {"sum": col("amount")}), expected
    )


def test_lines_are_concatenated_in_order_across_partitions(rows, groups):
    expected = [
        {"group": group, "n_lines": len(amounts), "text": "\n".join(map(str, amounts))}
        for group, amounts in groups.items()
    ]
    lines_df = rows.withColumn("text", col("amount").cast("string"))
    assert_same_rows(
        concat_lines_per_group(lines_df, ["group"], ["place"], "text"), expected
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_final_plan(top_n_per_group(rows, ["group"], ["place"], 3))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_join_with_own_aggregate_uses_skew_join(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997).alias("key")
    facts_df = spark.range(0, 90_000, numPartitions=8).select(key, "id")
    with configured(spark, SKEWED_DATA_SETTINGS):
        assert "skew=true" in get_final_plan(
            join_lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize("sign", [1, -1])
def test_leftover_cents_are_allocated_by_largest_remainder(spark, sign):
    weights_df = spark.createDataFrame(
        [("b", 1), (None, 1), ("a", 1), ("c", 4)], "name string, weight int"
    )
    input_df = weights_df.withColumns(
        {"group": lit(0), "amount": lit(sign * Decimal("0.10")), "total_weight": lit(7)}
    )
    cents = {
        row.name: sign * row.share * 100
        for row in allocate(input_df, ["group"], "name").collect()
    }
    assert cents == {"c": 6, None: 2, "a": 1, "b": 1}


@pytest.mark.parametrize("price", ["-1", "100", "2.005"])
def test_prices_must_be_whole_cents_in_range(price):
    with pytest.raises(ValueError, match="whole cents"):
        PriceList(standard=Decimal(price))
