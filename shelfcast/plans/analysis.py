"""Sales history reports for feature selection, model selection and run sizing."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.main_effects import fit_main_effects, compute_series_levels
from shelfcast.models.segments import segment_stores, compute_weekday_profiles
from shelfcast.operators import catalog, effects, patterns, sketches
from shelfcast.operators.series import build_demand_history
from shelfcast.operators.timeline import infer_timeline
from shelfcast.sources.inputs import Inputs


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' start date, last sale, volume and sparsity."""
    sales = Inputs(spark, data_dir).sales
    return catalog.summarize_series(sales, infer_timeline(sales))


def top_items_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales of the top 1,000 items by row count, as a dataset for experiments."""
    return catalog.get_top_item_sales(Inputs(spark, data_dir).sales)


def weekly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly sales to city, state and chain level."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_weekly_totals(inputs.sales, inputs.stores)


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of log sales by product family and lag."""
    inputs = Inputs(spark, data_dir)
    return patterns.compute_family_autocorrelation(
        build_demand_history(inputs.sales), inputs.products
    )


def weekday_seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detrended day-of-week seasonal indices for each series."""
    return patterns.compute_weekday_indices(
        build_demand_history(Inputs(spark, data_dir).sales)
    )


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of zero sales, which may indicate stockouts, closures or delistings."""
    inputs = Inputs(spark, data_dir)
    return patterns.find_zero_runs(build_demand_history(inputs.sales), inputs.traffic)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promotional sales uplift for each item."""
    return effects.compute_promotion_uplift(Inputs(spark, data_dir).sales)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's holiday sales lift relative to regular days."""
    inputs = Inputs(spark, data_dir)
    return effects.compute_holiday_lift(
        build_demand_history(inputs.sales),
        inputs.products,
        inputs.stores,
        inputs.holidays,
    )


def payday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's sales lift by days since the last payday."""
    inputs = Inputs(spark, data_dir)
    return effects.compute_payday_lift(
        build_demand_history(inputs.sales), inputs.products
    )


def traffic_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between lagged traffic and sales for each store."""
    inputs = Inputs(spark, data_dir)
    return effects.compute_traffic_correlations(
        inputs.sales, inputs.traffic, infer_timeline(inputs.sales)
    )


def item_store_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item and store main effects, which give an expected sales level for any item-store pair."""
    sales = Inputs(spark, data_dir).sales
    return fit_main_effects(compute_series_levels(sales, infer_timeline(sales)))


def cluster_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores by their day-of-week sales profile."""
    return segment_stores(compute_weekday_profiles(Inputs(spark, data_dir).sales))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active series, items and stores per family and month."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_active_series(inputs.sales, inputs.products)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily units by family and promotion status."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_sales_quantiles(inputs.sales, inputs.products)


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: items that account for a large share of the sales rows."""
    return sketches.estimate_heavy_hitters(Inputs(spark, data_dir).sales)
