"""Long-only backtest of daily predictions: hold a stock only after a predicted rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    map_from_entries,
    max_by,
    product,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from textsignal.operators.prices import (
    PRICE_KEYS,
    compute_price_changes,
    symbol_date_window,
)

# Drawdowns below this threshold are treated as floating-point error.
MIN_DRAWDOWN = 1e-9


def compute_daily_values(predictions: DataFrame, price_fetches: DataFrame) -> DataFrame:
    """Return ``symbol, trade_date, pct_change, position, strategy_value, hold_value, drawdown``.

    ``predictions`` has one row of ``symbol, day, prediction`` per day. To avoid look-ahead bias,
    the position is the prediction for the previous date with a price, or 0 if there is none.
    Values start from 1 and cover each symbol's prediction date range, excluding costs and interest.
    """
    by_day = map_from_entries(collect_list(struct("day", "prediction"))).alias("by_day")
    # Each symbol's map is bounded by the number of days, as are the window partitions below.
    signals = predictions.groupBy("symbol").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), by_day
    )
    position = zeroifnull(try_element_at("by_day", "previous_date"))
    daily_positions = (
        compute_price_changes(price_fetches)
        .join(signals, "symbol")
        .filter("previous_date >= first_day AND trade_date <= last_day")
        .withColumn("position", position)
    )

    running_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth = col("price") / col("previous_price")
    strategy_growth = when(col("position") == 1, growth).otherwise(1.0)
    daily_values = daily_positions.select(
        *PRICE_KEYS,
        "pct_change",
        "position",
        product(strategy_growth).over(running_window).alias("strategy_value"),
        product(growth).over(running_window).alias("hold_value"),
    )
    drawdown = 1 - col("strategy_value") / greatest(
        F.max("strategy_value").over(running_window), lit(1)
    )
    return daily_values.withColumn(
        "drawdown", when(drawdown < MIN_DRAWDOWN, 0.0).otherwise(drawdown)
    )


def summarize_backtest(daily_values: DataFrame) -> DataFrame:
    """Summarize ``compute_daily_values`` by symbol: days, days held, final values, max drawdown."""
    return daily_values.groupBy("symbol").agg(
        count("*").alias("n_days"),
        count_if(col("position") == 1).alias("days_held"),
        *(
            max_by(name, "trade_date").alias(name)
            for name in ("strategy_value", "hold_value")
        ),
        F.max("drawdown").alias("max_drawdown"),
    )
