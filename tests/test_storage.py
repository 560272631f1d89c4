"""Tests for file formats, versioned folders and the tables built on them."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from ratingloom.cluster import create_small_dataframe
from ratingloom.sources import appends, upserts
from ratingloom.sources.appends import AppendOnlyTable
from ratingloom.sources.formats import load_table, save_table
from ratingloom.sources.upserts import StaticLookupTable, UpsertTable
from ratingloom.sources.versions import (
    VersionedFolder,
    publish_table,
    read_published_table,
)
from tests.comparison import assert_same_rows

SCHEMA = "key string, value string"
SPECIAL_CHARACTERS = 'N,"\\\r\n\t #\x00\ufeff😀'


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_special_characters(spark, tmp_path, file_format):
    texts = (
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(SPECIAL_CHARACTERS, repeat=length)
    )
    rows = [(text, text) for text in (None, *texts)]
    save_table(create_small_dataframe(spark, rows, SCHEMA), str(tmp_path), file_format)
    assert_same_rows(
        load_table(spark, str(tmp_path), file_format, SCHEMA).collect(), rows
    )


def test_save_modes(spark, tmp_path):
    path, df = str(tmp_path / "table"), spark.range(3)
    for mode, expected_count in (
        ("overwrite", 3),
        ("append", 6),
        ("ignore", 6),
        ("overwrite", 3),
    ):
        save_table(df, path, mode=mode)
        assert load_table(spark, path).count() == expected_count
    with pytest.raises(AnalysisException):
        save_table(df, path, mode="error")


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    location = str(tmp_path)
    publish_table(spark.range(1), location)
    with pytest.raises(InterruptedError), VersionedFolder(
        spark, location
    ).publish() as folder:
        spark.range(2).write.parquet(folder)
        raise InterruptedError
    assert read_published_table(spark, location).count() == 1

    publish_table(spark.range(3), location)
    assert read_published_table(spark, location).count() == 3


def test_upserts_match_dict_updates_across_compactions_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "CHANGES_PER_MERGE", 3)
    table = UpsertTable.open_or_create(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"]
    )
    assert table.read().isEmpty()

    expected = {}
    batches = [
        {"a": "1", None: "2"},
        {"b": "3", None: "4"},
        {},
        {"a": None, "": "5"},
        {None: "6"},
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(create_small_dataframe(spark, batch.items(), SCHEMA), batch_id)
        expected |= batch
        if batch_id == 0:
            table.replace(table.read())
        assert_same_rows(
            UpsertTable(spark, str(tmp_path)).read().collect(), expected.items()
        )

    assert table.has_batch(0) and not table.has_batch(len(batches))
    lookup_keys_df = create_small_dataframe(
        spark, [(None, ""), ("b", ""), ("b", ""), ("missing", "")], SCHEMA
    )
    assert_same_rows(
        table.rows_for(lookup_keys_df).collect(), [(None, "6"), ("b", "3")]
    )


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        UpsertTable(spark, str(tmp_path))


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1):
        AppendOnlyTable(spark, str(tmp_path), "id bigint").append(
            spark.range(2), batch_id
        )
    assert AppendOnlyTable(spark, str(tmp_path), "id bigint").read().count() == 4


def get_input_folders(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_direct_parquet_read_fails_instead_of_combining_versions(spark, tmp_path):
    for _ in range(2):
        publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "CHANGES_PER_MERGE", 2)
    table = UpsertTable.open_or_create(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], buckets=6
    )
    table.replace(
        create_small_dataframe(spark, ((str(key), "old") for key in range(100)), SCHEMA)
    )
    folders_before = get_input_folders(table.read())
    batch_df = create_small_dataframe(spark, [("7", "new")], SCHEMA)
    assert (
        len(folders_before) == 6
        and len(get_input_folders(table.rows_for(batch_df))) == 1
    )

    for event_id in (1, 2):
        table.upsert(
            batch_df,
            event_ids=create_small_dataframe(spark, [(event_id,)], "event_id bigint"),
        )
    folders_after = get_input_folders(table.read())
    assert len(folders_after) == 6 and len(folders_after - folders_before) == 1
    assert dict(table.read().collect()) == {str(key): "old" for key in range(100)} | {
        "7": "new"
    }
    assert sorted(table.applied_event_ids().collect()) == [(1,), (2,)]
    assert len(get_input_folders(table.applied_event_ids())) == 1


def test_static_lookup_table_is_sized_and_bucketed_only_once(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    save_table(spark.range(50), str(tmp_path))
    table = StaticLookupTable(load_table(spark, str(tmp_path)), "id")
    assert table.rows_for(spark.range(3, 4)).collect() == [(3,)]
    # Overwriting deletes the original files, so any rescan of the source would fail.
    save_table(spark.range(0), str(tmp_path))
    assert sorted(table.rows_for(spark.range(48, 52)).collect()) == [(48,), (49,)]


def test_streaming_batches_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(appends, "FOLDERS_PER_MERGE", 2)
    for batch_id in (0, 1, 2, 3, 4, 1):
        AppendOnlyTable(spark, str(tmp_path), "id bigint").append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    df = AppendOnlyTable(spark, str(tmp_path), "id bigint").read()
    assert (
        sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]
        and len(get_input_folders(df)) == 2
    )
