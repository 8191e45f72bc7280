"""Tests that multiline records in large CSV files are reassembled without sampling the input."""

from __future__ import annotations

from tests.support import bag
from tillhouse.session import HOT_KEY_ROWS
from tillhouse.sources.csv import read_records


def test_reassembles_records_across_blocks_and_splits_without_range_shuffle(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.name, 2)
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    records = [f'{n},"' + 'a""\r\n\n' * (n % 9) + '"' for n in range(60)]
    for filename, file_records in {
        "a.csv": records[:58],
        "b.csv": records[58:],
    }.items():
        (tmp_path / filename).write_bytes(
            "\n".join(["id,text", *file_records, ""]).encode()
        )
    monkeypatch.setattr(type(session.range(0)), "repartitionByRange", None)
    result_df = read_records(session, [str(tmp_path)], multiline=True)
    assert bag(result_df) == bag((record,) for record in records)
