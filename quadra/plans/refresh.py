"""Incrementally maintained panel, dictionary and feature tables.

Loads are idempotent: each has a label, and repeating a label is a no-op, so jobs are safe to rerun.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quadra.operators.features import DEFAULT_LAG_SPEC, with_temporal_features
from quadra.operators.listings import coerce_numeric, is_offer
from quadra.operators.ordering import with_lookback, with_row_index
from quadra.operators.panel import added_totals, cell_totals, identified_cells, means
from quadra.operators.skew import lookup_join, split_by_group_size
from quadra.runtime import materialize
from quadra.schema import (
    MEASURES,
    ROOM_MEASURES,
    SALE_OFFER,
    UPDATE_SCHEMA,
    InputError,
    require_columns,
)
from quadra.sources.stored import AppendTable, MergeTable, UpsertTable

KEY_COLUMNS = ["id", "date"]
DERIVED_COLUMNS = DEFAULT_LAG_SPEC.names(MEASURES)
FEATURE_SCHEMA = f"{UPDATE_SCHEMA}, " + ", ".join(
    f"{name} double" for name in DERIVED_COLUMNS
)
INITIAL_LOAD_LABEL = "initial"


class StoredListingPanel:
    """An incrementally aggregated panel for one offer type that accepts listings from any month.

    Sums and counts are stored by neighbourhood *name* and ids are assigned on read. A new name shifts
    the ids that sort after it, but no stored row has to be rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, offer: str = SALE_OFFER):
        totals_ddl = ", ".join(
            f"sum_{name} double, n_{name} bigint" for name in MEASURES
        )
        schema = f"date date, bairro string, n_listings bigint, {totals_ddl}, first_load int, last_load int"
        self.table = MergeTable(spark, path, schema, ["date", "bairro"], self._added)
        self.offer = offer

    def add(self, listings_df: DataFrame, label: str) -> None:
        """Aggregate and merge one load of raw listings. Missing room count columns are treated as null."""
        if self.table.has_load(label):
            return
        require_columns(listings_df.columns, ("ano", "mes"), "the listings")
        missing_cols = {
            name: F.lit(None).cast("double")
            for name in ROOM_MEASURES
            if name not in listings_df.columns
        }
        load_number = F.lit(self.table.n_loads())
        totals_df = cell_totals(
            listings_df.withColumns(missing_cols), is_offer(self.offer)
        )
        self.table.merge(
            totals_df.withColumns(
                {"first_load": load_number, "last_load": load_number}
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return the panel with neighbourhood names, listing counts and each row's ``change`` in the latest load."""
        latest_load = self.table.n_loads() - 1
        change_type = (
            F.when(F.col("first_load") == latest_load, "inserted")
            .when(F.col("last_load") == latest_load, "updated")
            .otherwise("unchanged")
        )
        totals_df = identified_cells(self.table.read())
        return totals_df.select(
            "date",
            "id",
            "bairro",
            "n_listings",
            *means(totals_df),
            change_type.alias("change"),
        )

    @staticmethod
    def _added(totals_df: DataFrame) -> DataFrame:
        load_range_aggs = [
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        return totals_df.groupBy("date", "bairro").agg(
            *added_totals(totals_df), *load_range_aggs
        )


class StoredDictionary:
    """An append-only mapping of neighbourhood names to stable ids. New names get the next ids in sorted order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, "bairro string, id bigint, first_load int"
        )

    def add(self, listings_df: DataFrame, label: str) -> None:
        """Assign ids to the new names in one load of listings and append them."""
        if self.table.has_load(label):
            return
        existing_df = self.table.read()
        names_df = listings_df.select("bairro").dropna().distinct()
        # Materialize so that Spark cannot push the anti join down to the listings, where the join key is skewed.
        new_df = with_row_index(
            materialize(names_df).join(existing_df, "bairro", "left_anti"),
            ["bairro"],
            "id",
        )
        assigned_cols = {
            "id": F.col("id") + existing_df.count(),
            "first_load": F.lit(self.table.n_loads()),
        }
        self.table.append(new_df.withColumns(assigned_cols), label)

    def read(self) -> DataFrame:
        """Return each name with its id, whether the latest load added it, and the id a full rebuild would assign."""
        is_new = F.col("first_load") == self.table.n_loads() - 1
        names_df = self.table.read().select("bairro", "id", is_new.alias("is_new"))
        return with_row_index(names_df, ["bairro"], "rebuilt_id")


class StoredPanel:
    """A panel maintained by versioned upserts. The highest ``update_no`` wins, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark,
            path,
            f"{UPDATE_SCHEMA}, is_initial boolean",
            KEY_COLUMNS,
            self._newest,
        )

    def initialize(self, panel_df: DataFrame) -> None:
        """Store the initial panel, which must have one row per series and date. No-op if already initialized."""
        _validate_initial_load(self.table)
        self.table.merge(
            _to_update_schema(panel_df).withColumn("is_initial", F.lit(True)),
            INITIAL_LOAD_LABEL,
        )

    def apply(self, updates_df: DataFrame, label: str) -> None:
        """Merge one load of updates."""
        self.table.merge(
            _to_update_schema(updates_df).withColumn("is_initial", F.lit(False)), label
        )

    def read(self) -> DataFrame:
        """Return the panel with each row's highest ``update_no`` and its ``change`` since the initial load."""
        change_type = (
            F.when(F.col("update_no").isNull(), "kept")
            .when(F.col("is_initial"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            "date", "id", *MEASURES, "update_no", change_type.alias("change")
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return get_latest_updates(df, F.max("is_initial").alias("is_initial"))


class StoredFeatures:
    """A panel with lag and moving average features. Updates rewrite only the affected rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, path, f"{FEATURE_SCHEMA}, refreshed boolean", KEY_COLUMNS
        )

    def initialize(self, panel_df: DataFrame) -> None:
        """Compute and store the features of the initial panel. No-op if already initialized."""
        _validate_initial_load(self.table)
        if not self.table.has_load(INITIAL_LOAD_LABEL):
            features_df = with_temporal_features(_to_update_schema(panel_df))
            self.table.upsert(
                features_df.withColumn("refreshed", F.lit(False)), INITIAL_LOAD_LABEL
            )

    def apply(self, updates_df: DataFrame, label: str) -> None:
        """Recompute every row with an update in its lookback window. Series without updates are not shuffled."""
        if self.table.has_load(label):
            return

        def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
            needs_refresh = F.max("is_updated").over(
                window.rowsBetween(-DEFAULT_LAG_SPEC.reach, 0)
            )
            return {
                **DEFAULT_LAG_SPEC.earlier_rows(window, MEASURES),
                "refreshed": needs_refresh,
            }

        incoming_df = _to_update_schema(updates_df)
        combined_df = incoming_df.withColumn("is_updated", F.lit(True)).unionByName(
            self._within_reach(incoming_df).select(
                *incoming_df.columns, F.lit(False).alias("is_updated")
            )
        )
        # Materialize so that computing series sizes for the lookback does not repeat the merge shuffles.
        merged_df = materialize(
            get_latest_updates(combined_df, F.max("is_updated").alias("is_updated"))
        )
        refreshed_df = with_lookback(
            merged_df, ["id"], ["date"], DEFAULT_LAG_SPEC.reach, build_lookback_columns
        ).filter("refreshed")
        self.table.upsert(
            DEFAULT_LAG_SPEC.derive(refreshed_df.drop("is_updated"), MEASURES), label
        )

    def read(self) -> DataFrame:
        """Return all feature rows. ``refreshed`` flags those recomputed by any update so far."""
        return self.table.read().select(
            *KEY_COLUMNS, "refreshed", *MEASURES, *DERIVED_COLUMNS
        )

    def _within_reach(self, updates_df: DataFrame) -> DataFrame:
        """Return the current rows of each updated series, from its earliest update's lookback window onwards."""
        first_updates_df = materialize(
            updates_df.groupBy("id").agg(F.min(F.to_date("date")).alias("first_update"))
        )
        stored_df = lookup_join(
            self.table.read_uncombined(), first_updates_df, ["id"], "inner"
        )
        # Null dates sort last within a series, so keep rows where the comparison is null.
        is_earlier = F.coalesce(F.col("date") < F.col("first_update"), F.lit(False))
        df = _filter_latest_dates(
            stored_df.filter(is_earlier), DEFAULT_LAG_SPEC.reach
        ).unionByName(stored_df.filter(~is_earlier))
        # Each load is deduplicated on write, so duplicate keys can only occur across loads.
        return (
            self.table.combine(df)
            if self.table.n_loads() > 1
            else df.select(self.table.columns)
        )


class StoredLatestFeatures:
    """The latest feature row of each series.

    Only the last three rows per series are retained. There are no deletes, so older rows are never needed again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(spark, path, UPDATE_SCHEMA, ["id"], self._recent)

    def apply(self, updates_df: DataFrame, label: str) -> None:
        """Merge one load of updates. Rows without an ``update_no`` have the lowest precedence."""
        incoming_df = _to_update_schema(updates_df)
        if self.table.has_load(label):
            return
        # All updates for a series' latest dates are shuffled to one task, so deduplicate hot keys first.
        normal_df, skewed_df = split_by_group_size(incoming_df, ["id"])
        self.table.merge(
            (
                normal_df
                if skewed_df is None
                else normal_df.unionByName(get_latest_updates(skewed_df))
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return the latest row of each series with its lags and moving averages."""
        window = Window.partitionBy("id").orderBy("date")
        is_latest = F.lead("date").over(window).isNull()
        df = self.table.read().withColumns(
            {**DEFAULT_LAG_SPEC.earlier_rows(window, MEASURES), "is_latest": is_latest}
        )
        return DEFAULT_LAG_SPEC.derive(df.filter("is_latest"), MEASURES).select(
            *KEY_COLUMNS, *MEASURES, *DERIVED_COLUMNS
        )

    @staticmethod
    def _recent(df: DataFrame) -> DataFrame:
        # Repartition the few remaining rows so that no task holds both the window sort and the aggregation in memory.
        return get_latest_updates(
            _filter_latest_dates(df, DEFAULT_LAG_SPEC.reach + 1).repartition(
                *KEY_COLUMNS
            )
        )


def get_latest_updates(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by series and date, keeping the entire row with the highest ``update_no``. Null ranks lowest."""
    version = F.coalesce("update_no", F.lit(-(2**63)))
    latest_measures = [F.max_by(name, version).alias(name) for name in MEASURES]
    return df.groupBy(KEY_COLUMNS).agg(
        *latest_measures, F.max("update_no").alias("update_no"), *extra_aggs
    )


def _filter_latest_dates(df: DataFrame, n_dates: int) -> DataFrame:
    """Keep all rows on the last ``n_dates`` dates of each series. Each task prunes older rows before the shuffle."""
    date_rank = F.dense_rank().over(Window.partitionBy("id").orderBy(F.desc("date")))
    return df.withColumn("age", date_rank).filter(F.col("age") <= n_dates).drop("age")


def _validate_initial_load(table: MergeTable) -> None:
    if table.n_loads() and not table.has_load(INITIAL_LOAD_LABEL):
        raise InputError(
            f"The table at {table.path} has taken updates, which an initial panel would overwrite"
        )


def _to_update_schema(df: DataFrame) -> DataFrame:
    require_columns(df.columns, [*KEY_COLUMNS, *MEASURES], "the panel")
    update_no = F.col("update_no") if "update_no" in df.columns else F.lit(None)
    return coerce_numeric(
        df.select(update_no.cast("bigint").alias("update_no"), *KEY_COLUMNS, *MEASURES),
        MEASURES,
    )
