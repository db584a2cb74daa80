"""Tests for stored tables: idempotent loads, incremental writes and recovery from interrupted loads."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from quadra.plans.refresh import (
    StoredDictionary,
    StoredFeatures,
    StoredLatestFeatures,
    StoredListingPanel,
    StoredPanel,
)
from quadra.queries import refresh_sql, streams_sql
from quadra.schema import UPDATE_SCHEMA
from quadra.sources.filesystem import write_json
from quadra.sources.stored import FOLDERS_PER_MERGE, AppendTable, UpsertTable
from quadra.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    get_executed_plan,
)

SCHEMA = "key int, value string"


def test_failed_upsert_preserves_previous_state_and_can_be_retried(spark, tmp_path):
    def open_table() -> UpsertTable:
        return UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])

    open_table().upsert(spark.createDataFrame([(0, "a"), (1, "b")], SCHEMA), "first")
    updates_df = spark.createDataFrame([(1, "c"), (3, "d")], SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        open_table().upsert(
            updates_df.withColumn("value", F.raise_error("stopped").cast("string")),
            "2/ª *",
        )
    assert_same_rows(open_table().read().drop("load_no"), [(0, "a"), (1, "b")])

    open_table().upsert(updates_df, "2/ª *")
    assert_same_rows(
        open_table().read().drop("load_no"), [(0, "a"), (1, "c"), (3, "d")]
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_read_after_upsert_avoids_shuffle(spark, tmp_path, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        spark.range(5000).selectExpr("int(id) AS key", "'old' AS value"), "first"
    )
    table.upsert(spark.createDataFrame([(1, "new")], SCHEMA), "second")
    result_df = table.read()
    assert not re.search(
        "Aggregate" if is_large else "Aggregate|hashpartitioning",
        get_executed_plan(result_df),
    )
    assert_same_rows(result_df.groupBy("value").count(), [("old", 4999), ("new", 1)])


@pytest.mark.parametrize("n_others", [0, 20_000])
def test_upsert_handles_null_keys_and_hash_collisions(spark, tmp_path, n_others):
    schema = "a int, b int, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["a", "b"])
    filler_df = spark.range(n_others).selectExpr("int(id)", "-1", "'other'")
    # Hashing skips nulls, so the first two keys have the same hash.
    initial_rows = [
        (1, None, "old"),
        (None, 1, "kept"),
        (None, None, "old"),
        (2, 2, "old"),
    ]
    table.upsert(spark.createDataFrame(initial_rows, schema).union(filler_df), "first")
    loads = {
        "second": [(1, None, "new"), (None, None, "new"), (2, 2, "new")] * 2,
        "empty": [],
        "third": [(2, 2, None)],
    }
    for label, rows in loads.items():
        table.upsert(spark.createDataFrame(rows, schema), label)
        last_row = (2, 2, None, 3) if label == "third" else (2, 2, "new", 1)
        expected = [
            (1, None, "new", 1),
            (None, 1, "kept", 0),
            (None, None, "new", 1),
            last_row,
        ]
        assert_same_rows(
            table.read().filter("value IS DISTINCT FROM 'other'"), expected
        )


def test_compaction_merges_small_loads_and_skips_large_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(100_000), "large")
    for i in range(FOLDERS_PER_MERGE + 2):
        table.append(spark.range(1, numPartitions=1), f"small {i}")
    assert table.read().count() == 100_000 + FOLDERS_PER_MERGE + 2
    superseded_prefixes = [
        folder.rpartition("-")[0] for folder in table.superseded_folders()
    ]
    assert superseded_prefixes == [
        f"{tmp_path}/load-{n + 1:08d}" for n in range(FOLDERS_PER_MERGE)
    ]
    reopened_table = AppendTable(spark, str(tmp_path), "id bigint")
    assert (
        reopened_table.n_loads() == FOLDERS_PER_MERGE + 3
        and reopened_table.has_load("small 0")
    )


def test_read_ignores_uncommitted_load_files(spark, tmp_path):
    spark.createDataFrame([(0, "lost")], SCHEMA).write.parquet(
        f"{tmp_path}/load-00000000-stopped"
    )
    write_json(spark, f"{tmp_path}/_labels/a.json", 0)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().isEmpty() and not table.has_load("a")
    table.upsert(spark.createDataFrame([(1, "kept")], SCHEMA), "b")
    assert table.read().count() == 1 and not table.has_load("a")


def test_listing_loads_are_idempotent_and_source_is_not_rescanned(
    spark, awkward_dir, tmp_path
):
    listings_df = load_table(spark, awkward_dir, "listings")
    bucket_col = F.pmod(F.xxhash64("bairro", "preco"), F.lit(3))
    for bucket_id in (0, 1, 1, 2, 0):
        StoredListingPanel(spark, str(tmp_path)).add(
            listings_df.filter(bucket_col == bucket_id), f"load {bucket_id}"
        )
    panel_df = StoredListingPanel(spark, str(tmp_path)).read()
    assert_matches_sql(
        panel_df.drop("change"), streams_sql.NAMED_SALE_PANEL, awkward_dir
    )
    assert all(str(tmp_path) in path for path in panel_df.inputFiles())


def test_dictionary_is_append_only(spark, tmp_path):
    dictionary = StoredDictionary(spark, str(tmp_path))
    dictionary.add(
        spark.createDataFrame(["d", "b", None], "string").toDF("bairro"), "first"
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    for label in ("second", "second", "second under another name"):
        dictionary.add(
            spark.createDataFrame(["c", "b", "a"], "string").toDF("bairro"), label
        )
    assert_same_rows(
        dictionary.read().drop("is_new"),
        [("b", 0, 1), ("d", 1, 3), ("a", 2, 0), ("c", 3, 2)],
    )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize(
    "kind, sql",
    [
        (StoredPanel, refresh_sql.UPSERTED_PANEL),
        (StoredFeatures, refresh_sql.REFRESHED_FEATURES),
    ],
    ids=["panel", "features"],
)
def test_stale_and_duplicate_updates_are_ignored(
    spark, awkward_dir, tmp_path, kind, sql
):
    store = kind(spark, str(tmp_path))
    updates_df = load_table(spark, awkward_dir, "panel_updates")
    store.initialize(load_table(spark, awkward_dir, "price_panel"))
    for label, condition in {
        "new": "update_no > 150",
        "old": "update_no <= 150",
        "again": "update_no < 99",
    }.items():
        store.apply(updates_df.filter(condition), label)
    assert_matches_sql(store.read(), sql, awkward_dir)


def test_single_update_rewrites_only_three_feature_rows(spark, awkward_dir, tmp_path):
    store = StoredFeatures(spark, str(tmp_path))
    store.initialize(load_table(spark, awkward_dir, "price_panel"))
    store.apply(
        spark.createDataFrame([(1, date(2021, 3, 15), 1, *[1.0] * 5)], UPDATE_SCHEMA),
        "one",
    )
    assert store.read().filter("refreshed").count() == 3
    assert spark.read.parquet(f"{tmp_path}/load-00000001-*").count() == 3


@pytest.mark.parametrize(
    "kind", [StoredPanel, StoredLatestFeatures, StoredListingPanel]
)
def test_single_row_load_writes_one_row_without_reading_existing_data(
    spark, sample_dir, tmp_path, kind
):
    store = kind(spark, str(tmp_path))
    is_listings = kind is StoredListingPanel
    apply_load = store.add if is_listings else store.apply
    apply_load(
        load_table(spark, sample_dir, "listings" if is_listings else "price_panel"),
        "all",
    )
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("load-*/part-*")
    }
    for path in original_contents:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable")
    apply_load(
        load_table(
            spark, sample_dir, "listings" if is_listings else "panel_updates"
        ).limit(1),
        "one",
    )
    assert spark.read.parquet(f"{tmp_path}/load-00000001-*").count() == 1

    for path, content in original_contents.items():
        path.write_bytes(content)
    table = store.table
    assert_same_rows(
        table.read(), table.combine(table.read_uncombined()).select(table.columns)
    )
