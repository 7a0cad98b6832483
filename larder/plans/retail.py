"""Tables derived from a directory of raw inputs, shared by queries and jobs."""

from functools import cached_property
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.functions.metrics import total
from larder.operators import (
    censoring,
    cleaning,
    demand,
    features,
    ordering,
    outliers,
    stock,
)
from larder.operators.tally import RunCounters
from larder.schemas import INVENTORY, LOSSES, PRODUCTS, SALES, SERIES_KEYS, InputKind
from larder.settings import DEFAULTS, CensoringMethod, InputFormat, Settings
from larder.sources.csv_folder import read_csv_input
from larder.sources.loads import read_load
from larder.sources.tables import read_table
from larder.storage.scratch import materialize
from larder.storage.store import Store


class RetailTables:
    """Tables derived from a run's four inputs. Each is built on first use, and at most once.

    All tables are lazy, except where a step needs statistics over all demand before it can proceed.
    Those steps start from the materialized ``sale_totals``, so raw sales are scanned only once.
    ``tally`` holds the counters collected during materialization.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.tally = RunCounters()
        self._raw: dict[InputKind, DataFrame] = {}
        self._stored: dict[InputKind, DataFrame] = {}

    def raw(self, kind: InputKind) -> DataFrame:
        """Read a raw input and validate that it has the required columns."""
        if kind not in self._raw:
            raw_df = self._read(kind)
            cleaning.check_columns(raw_df, kind)
            self._raw[kind] = raw_df
        return self._raw[kind]

    def _read(self, kind: InputKind) -> DataFrame:
        source = self.settings.source
        if source.format == InputFormat.CSV:
            return read_csv_input(self.spark, self.data_dir, kind, source)
        if source.format == InputFormat.LOAD:
            return read_load(Store(self.spark, self.data_dir), kind, source.load_id)
        return read_table(self.spark, self.data_dir, kind.raw_table)

    def standardized(self, kind: InputKind) -> DataFrame:
        """Return an input with standard column names and types, including duplicates."""
        return cleaning.standardize(self.raw(kind), self.settings.source.date_formats)

    def clean(self, kind: InputKind) -> DataFrame:
        """Return a standardized input, deduplicated unless disabled in the settings."""
        if kind in self._stored:
            return self._stored[kind]
        return self._without_repeats(self.standardized(kind).drop("received_at"))

    def store_sales_and_stock(self) -> None:
        """Clean and materialize sales and inventory concurrently, for jobs that reuse both."""
        steps = [
            lambda: self.plausible_demand,
            lambda: materialize(self.clean(INVENTORY)),
        ]
        _, self._stored[INVENTORY] = run_concurrently(self.spark, call, steps)

    def _without_repeats(self, rows: DataFrame, are_slim: bool = False) -> DataFrame:
        return (
            cleaning.drop_repeats(rows, are_slim)
            if self.settings.source.drop_repeats
            else rows
        )

    @cached_property
    def sale_lines(self) -> DataFrame:
        """Cleaned sale lines, pruned to the columns needed to compute demand."""
        return self._without_repeats(
            demand.fingerprint_sales(self.standardized(SALES)), are_slim=True
        )

    @cached_property
    def inventory(self) -> DataFrame:
        """Cleaned warehouse inventory counts."""
        return self.clean(INVENTORY)

    @cached_property
    def products(self) -> DataFrame:
        """Cleaned product records, possibly several per SKU."""
        return self.clean(PRODUCTS)

    @cached_property
    def losses(self) -> DataFrame:
        """Cleaned write-offs."""
        return self.clean(LOSSES)

    @cached_property
    def stock_days(self) -> DataFrame:
        """Stock per SKU and inventory count date."""
        return stock.flag_stockout_days(self.inventory)

    @cached_property
    def stock_on_hand(self) -> DataFrame:
        """Stock per SKU as of its latest inventory count."""
        return stock.stock_on_hand(self.inventory)

    @cached_property
    def daily_demand(self) -> DataFrame:
        """Daily demand as a lazy plan over raw sales, for queries that read it once."""
        return demand.daily_demand(self.sale_lines)

    @cached_property
    def sale_totals(self) -> DataFrame:
        """Materialized sums and counts of all cleaned sale lines, including those with null keys."""
        count_exprs = {
            "sales_rows": total("lines"),
            "demand_rows": F.count_if(demand.has_series_keys_and_date()),
        }
        lines = demand.fingerprint_sales(self.standardized(SALES))
        repartitioned = demand.repartition_by_series_month(
            lines, self.raw(SALES).count()
        )
        totals = demand.sale_totals(
            self._without_repeats(repartitioned, are_slim=True), by=["month"]
        )
        return materialize(
            self.tally.count(
                demand.sort_partitions_by_series(totals.drop("month")), **count_exprs
            )
        )

    @cached_property
    def stored_demand(self) -> DataFrame:
        """The ``daily_demand`` rows from materialized totals, for queries that reuse them."""
        return self.sale_totals.filter(demand.has_series_keys_and_date()).drop("lines")

    @cached_property
    def plausible_demand(self) -> DataFrame:
        """Daily demand with outliers removed, unless disabled in the settings."""
        options = self.settings.demand
        if not options.remove_outliers:
            return self.stored_demand
        return outliers.remove_outliers(
            self.stored_demand, options.outlier_method, options.outlier_factor
        )

    @cached_property
    def tidy_demand(self) -> DataFrame:
        """``plausible_demand``, gap-filled if enabled. Removed outliers are then filled with 0."""
        return self._days.drop("filled")

    @cached_property
    def flagged_demand(self) -> DataFrame:
        """``tidy_demand`` with stockout days flagged ``censored``, unless censoring is disabled."""
        return self._flagged_days.drop("filled")

    @cached_property
    def _days(self) -> DataFrame:
        if not self.settings.demand.fill_missing_dates:
            return self.plausible_demand.withColumn("filled", F.lit(False))
        return demand.fill_missing_dates(self.plausible_demand)

    @cached_property
    def _flagged_days(self) -> DataFrame:
        return self._flagged(self._days)

    def _flagged(self, days: DataFrame, series: DataFrame | None = None) -> DataFrame:
        if not self.settings.demand.censoring:
            return days.withColumn("censored", F.lit(False))
        return censoring.flag_censored(days, self.stock_days, series=series)

    def _counted(self, days: DataFrame) -> DataFrame:
        inlier_count = F.count_if(~F.col("filled"))
        censored_count = F.count_if("censored")
        return self.tally.count(
            days, plausible_rows=inlier_count, censored_rows=censored_count
        )

    @property
    def _stock_changes_demand(self) -> bool:
        options = self.settings.demand
        return (
            options.censoring and options.censoring_method != CensoringMethod.FLAG_ONLY
        )

    @cached_property
    def corrected_demand(self) -> DataFrame:
        """``flagged_demand`` with censored days excluded or imputed, if configured."""
        method = self.settings.demand.censoring_method
        return censoring.correct_censored(self.flagged_demand, method)

    @cached_property
    def history(self) -> DataFrame:
        """Demand history for models and backtests. Inventory is read only if it affects demand."""
        if not self._stock_changes_demand:
            return self.tidy_demand
        method = self.settings.demand.censoring_method
        if method == CensoringMethod.EXCLUDE:
            corrected = censoring.exclude_censored(self._counted(self._flagged_days))
        else:
            corrected = self._counted(
                censoring.correct_censored(self._flagged_days, method)
            )
        return materialize(corrected.drop("filled", "censored"))

    @cached_property
    def series(self) -> DataFrame:
        """The distinct series keys in ``history``, materialized."""
        return materialize(self.history.select(*SERIES_KEYS).distinct())

    @cached_property
    def feature_rows(self) -> DataFrame:
        """Rows of ``history`` with a complete feature set, excluding the SKU code."""
        return features.build_complete_features(self.history, self.settings.features)

    def training_rows(self) -> DataFrame:
        """Return ``feature_rows`` with the ``recent_mean`` and ``is_latest`` columns added."""
        enriched = features.with_is_latest(features.with_recent_mean(self.history))
        return features.build_complete_features(enriched, self.settings.features)

    def counted_feature_rows(self) -> DataFrame:
        """Return ``training_rows`` for a single write, which populates the pending counters."""

        def with_training_features(days: DataFrame) -> DataFrame:
            enriched = features.with_is_latest(features.with_recent_mean(days))
            return features.with_all_features(enriched, spec)

        spec = self.settings.features
        if self._stock_changes_demand:
            features_df = with_training_features(self.history)
        else:
            features_df = self._counted(
                self._flagged(with_training_features(self._days), self.series)
            )
        complete_df = features_df.filter("is_complete").drop(
            "is_complete", "filled", "censored"
        )
        return self.tally.count(complete_df, feature_rows=F.count("*"))

    @cached_property
    def sku_codes(self) -> DataFrame:
        """The integer encoding of each SKU in ``history``."""
        return features.sku_codes(self.history)

    def order_inputs(self, forecasts: DataFrame) -> DataFrame:
        """Join forecasts with each SKU's stock on hand and shelf life."""
        return ordering.order_inputs(forecasts, self.stock_on_hand, self.products)

    def orders(self, forecasts: DataFrame) -> DataFrame:
        """Recommend orders for the given forecasts using the configured order policy."""
        return ordering.recommend_orders(
            self.order_inputs(forecasts), self.settings.policy
        )
