"""Score streaming panel updates using lag features from the stored panel."""

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadra.models.price_model import PriceModel
from quadra.operators.features import DEFAULT_LAG_SPEC, LagSpec, earlier_row
from quadra.operators.listings import coerce_numeric
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize, max_group_rows
from quadra.schema import MEASURES
from quadra.sources.filesystem import exists, read_json, write_json
from quadra.sources.stored import AppendTable
from quadra.streaming.batches import start_foreach_batch

SCORED_UPDATE_SCHEMA = (
    "update_no bigint, id bigint, date date, n_imputed int, y_pred double"
)
MAX_BUCKETS = 2**14


class BucketedPanel:
    """A write-once copy of a panel, hash-partitioned by ``id`` so that series lookups can prune partitions."""

    def __init__(self, panel: DataFrame, path: str):
        spark = panel.sparkSession
        marker_path = f"{path}/_buckets"
        if not exists(spark, marker_path):
            n_buckets = min(
                max(math.ceil(panel.count() / max_group_rows(spark)), 1), MAX_BUCKETS
            )
            bucketed = panel.withColumn("bucket", self._bucket(n_buckets)).hint(
                "rebalance", "bucket"
            )
            data_dir = f"copy-{uuid.uuid4().hex[:8]}"
            bucketed.write.parquet(f"{path}/{data_dir}", partitionBy="bucket")
            write_json(spark, marker_path, [data_dir, n_buckets])
        data_dir, self._count = read_json(spark, marker_path)
        self._rows = spark.read.schema(
            panel.withColumn("bucket", F.lit(0)).schema
        ).parquet(f"{path}/{data_dir}")

    def series(self, ids: DataFrame) -> DataFrame:
        """Return the panel rows for the series in ``ids``, which must be unique on ``id``."""
        buckets = [
            bucket
            for (bucket,) in ids.select(self._bucket(self._count)).distinct().collect()
        ]
        pruned = self._rows.filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        ).drop("bucket")
        return lookup_join(pruned, ids, ["id"], "inner")

    @staticmethod
    def _bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash(F.col("id").cast("bigint")), F.lit(n_buckets))


class UpdateScorer:
    """Scores each update once, deriving its lags only from earlier-dated panel rows of the same series."""

    def __init__(
        self,
        model: PriceModel,
        panel: DataFrame,
        output: str,
        lags: LagSpec = DEFAULT_LAG_SPEC,
    ):
        self.model, self.lags = model, lags
        self.scores = AppendTable(panel.sparkSession, output, SCORED_UPDATE_SCHEMA)
        history = coerce_numeric(panel, MEASURES).select(
            "id", "date", F.struct(*MEASURES).alias("measures")
        )
        self.panel = BucketedPanel(history, f"{output}/panel")

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that scores panel updates."""
        return start_foreach_batch(updates, self.apply, self.scores.path, interval)

    def apply(self, updates: DataFrame, load_label: str) -> None:
        """Append scores for the updates whose ``update_no`` has not been scored yet."""
        updates = materialize(coerce_numeric(updates, MEASURES).distinct())
        # Update numbers mostly increase, so Parquet predicate pushdown on this range skips nearly all earlier scores.
        min_update_no, max_update_no = updates.agg(
            F.min("update_no"), F.max("update_no")
        ).collect()[0]
        existing_scores = self.scores.read().filter(
            F.col("update_no").between(min_update_no, max_update_no)
        )
        unscored = updates.join(existing_scores, "update_no", "left_anti")

        with_history = lookup_join(
            unscored, materialize(self._rows_before(updates)), ["id", "date"]
        )
        self.scores.append(
            self.model.score(self.lags.derive(with_history, MEASURES)), load_label
        )

    def _rows_before(self, updates: DataFrame) -> DataFrame:
        """Return the preceding panel rows for each updated series and date, in the format ``LagSpec.derive`` expects.

        This as-of join uses a union and a window to avoid row explosion, and shuffles only the updated
        series. Update dates are deduplicated before the union, so a series has at most two rows per
        calendar day regardless of the number of updates.
        """
        history = self.panel.series(updates.select("id").distinct())
        timeline = history.unionByName(
            updates.select("id", "date").distinct(), allowMissingColumns=True
        )
        is_update = F.col("measures").isNull()
        series_window = Window.partitionBy("id").orderBy("date", is_update.desc())
        lag_cols = {
            earlier_row(offset): F.expr(f"lag(measures, {offset}) IGNORE NULLS").over(
                series_window
            )
            for offset in range(1, self.lags.reach + 1)
        }
        return timeline.withColumns(lag_cols).filter(is_update).drop("measures")
