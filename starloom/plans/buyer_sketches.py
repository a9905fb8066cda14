"""Approximate distinct buyers for any period from daily HyperLogLog sketches, as exact counts aren't additive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_of, month_start, week_start
from starloom.functions.text import fold
from starloom.plans.revenue import drop_undated_sales
from starloom.plans.star import is_sale

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
GRAINS = {"day": day_of, "week": week_start, "month": month_start}


def build_daily_sketches(
    orders: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per date and channel. Duplicates don't affect sketches, so they are kept."""
    # Hash the ID because sketches ignore empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), precision)
    return (
        drop_undated_sales(orders.filter(is_sale()))
        .groupBy(day_of("order_date").alias("date"), fold("channel").alias("channel"))
        .agg(buyer_sketch.alias("buyers"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate unique_customers per grain, period_start and channel."""
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), trunc("date").alias("period_start"))
            for grain, trunc in GRAINS.items()
        )
    )
    return (
        sketches.select(F.inline(periods), "channel", "buyers")
        .groupBy("grain", "period_start", "channel")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("unique_customers"))
    )
