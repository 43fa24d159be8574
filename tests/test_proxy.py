from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import proxy as p

from conftest import MEDIUM, ODD, SMALL, assert_same_rows

CASES = [
    (p.action_counts, p.ACTION_COUNTS_SQL),
    (p.host_contains_filter, p.HOST_CONTAINS_SQL),
    (p.zero_byte_rows, p.ZERO_BYTE_ROWS_SQL),
    (p.users_in_both_actions, p.USERS_IN_BOTH_ACTIONS_SQL),
    (p.host_request_counters, p.HOST_REQUEST_COUNTERS_SQL),
    (p.proxy_invalid_columns, p.PROXY_INVALID_COLUMNS_SQL),
    (p.proxy_mask_counts, p.PROXY_MASK_COUNTS_SQL),
    (p.proxy_first_violation, p.PROXY_FIRST_VIOLATION_SQL),
    (p.proxy_file_audit, p.PROXY_FILE_AUDIT_SQL),
    (p.proxy_sample_ids, p.PROXY_SAMPLE_IDS_SQL),
    (p.proxy_sampled_rows, p.PROXY_SAMPLED_ROWS_SQL),
    (p.proxy_user_daily, p.PROXY_USER_DAILY_SQL),
    (p.user_lookup, p.USER_LOOKUP_SQL),
    (p.proxy_keyed_load, p.PROXY_KEYED_LOAD_SQL),
    (p.proxy_sequence_load, p.PROXY_SEQUENCE_LOAD_SQL),
    (p.proxy_sequence_page, p.PROXY_SEQUENCE_PAGE_SQL),
    (p.proxy_row_slice, p.PROXY_ROW_SLICE_SQL),
    (p.proxy_preview, p.PROXY_PREVIEW_SQL),
    (p.proxy_csv_round_trip, p.PROXY_ALL_ROWS_SQL),
    (p.proxy_compaction, p.PROXY_ALL_ROWS_SQL),
    (p.proxy_typed_load, p.PROXY_TYPED_LOAD_SQL),
    (p.proxy_resent_ids, p.PROXY_RESENT_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, job, sql):
    assert_same_rows(job(spark, MEDIUM), sql, MEDIUM)


@pytest.mark.parametrize("job,sql", CASES[:14], ids=[c[0].__name__ for c in CASES[:14]])
def test_odd_rows(spark, job, sql):
    assert_same_rows(job(spark, ODD), sql, ODD)


def test_unique_ids_are_fixed(spark):
    df = p.proxy_unique_ids(spark, SMALL)
    first = sorted(r["row_id"] for r in df.collect())
    again = sorted(r["row_id"] for r in df.collect())
    assert first == again
    assert len(set(first)) == len(first) == p.proxy_log(spark, SMALL).count()


def test_sequence_dense_under_any_partitioning(spark):
    from tidewater.operators.sequence import with_sequence

    df = spark.range(0, 997).select((F.col("id") % 13).alias("k"), F.col("id").alias("v"))
    for parts in (1, 3, 16):
        seq = with_sequence(df, ["k", "v"], offset=5, num_partitions=parts).collect()
        assert sorted(r["seq"] for r in seq) == list(range(5, 5 + 997))
        ordered = [(r["k"], r["v"]) for r in sorted(seq, key=lambda r: r["seq"])]
        assert ordered == sorted(ordered)


def test_audit_fails_on_missing_file(spark):
    with pytest.raises(ValueError):
        p.proxy_file_audit(spark, SMALL, expected_files=["no-such-file.csv"])


def test_csv_target_must_not_exist(spark, tmp_path):
    from tidewater.sources.files import write_csv

    df = p.proxy_log(spark, SMALL).limit(5)
    write_csv(df, str(tmp_path / "out"))
    with pytest.raises(Exception):
        write_csv(df, str(tmp_path / "out"))


def test_compaction_file_count(spark, tmp_path):
    from tidewater.session import table_path
    from tidewater.sources.files import compact, data_files

    out = compact(spark, table_path(SMALL, "proxy_log"), str(tmp_path / "c"), 3)
    assert out.count() == p.proxy_log(spark, SMALL).count()
    assert len(data_files(spark, str(tmp_path / "c"))) <= 3
    assert compact(spark, str(tmp_path / "missing"), str(tmp_path / "d"), 3) is None


@pytest.mark.parametrize("base", [MEDIUM, ODD])
def test_incremental_ingest(spark, base):
    assert_same_rows(p.proxy_incremental_ingest(spark, base), p.PROXY_INCREMENTAL_INGEST_SQL, base)


def test_keyed_load_can_be_written(spark, tmp_path):
    loaded = p.proxy_keyed_load(spark, SMALL)
    loaded.write.parquet(str(tmp_path / "keyed"))
    back = loaded.sparkSession.read.parquet(str(tmp_path / "keyed"))
    assert back.columns == ["id", *p.ALL_COLUMNS] and back.count() == loaded.count() > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_compaction_moves_whole_source_files(spark, tmp_path):
    from tidewater.sources.files import compact

    spark.range(0, 8000, 1, 8).write.parquet(str(tmp_path / "parts"))
    out = compact(spark, str(tmp_path / "parts"), str(tmp_path / "merged"), 2)
    homes = out.selectExpr("id div 1000 as part", "_metadata.file_name as file").distinct().collect()
    assert out.count() == 8000 and len(homes) == 8 and len({r.file for r in homes}) <= 2
