"""Tests for strict CSV parsing and the initial load. The malformed records are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.made_up import format_csv_line
from tests.support import at, bag, create_stored_df, get_physical_plan
from tillhouse.entities import BIGINT, ENTITIES, PRICE, TEXT, TIMESTAMP, Entity, Field
from tillhouse.ingest.exports import validate_and_route_records
from tillhouse.ingest.initial_load import audit_load, load_export
from tillhouse.session import HOT_KEY_ROWS
from tillhouse.sources.csv import (
    MAX_RECORD_LINES,
    parse_records,
    read_records,
    write_records,
)
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table

FIELDS = (
    Field("id", BIGINT),
    Field("name", TEXT, 5),
    Field("price", PRICE),
    Field("at", TIMESTAMP),
)
SAMPLE_ENTITY = Entity("things", "thing", FIELDS)

VALID_RECORDS = {
    '1,"a,""b""",1.5,': (1, 'a,"b"', Decimal("1.50"), None),
    '"2","",-0.005,': (2, "", Decimal("-0.01"), None),
    "-3,,99999999.994,": (-3, None, Decimal("99999999.99"), None),
    "04, é🙂\t ,,2026-03-08 02:30:00.12": (
        4,
        " é🙂\t ",
        None,
        at("03-08 02:30:00.120"),
    ),
    '5,"\n",,"2024-02-29 23:59:59"': (5, "\n", None, datetime(2024, 2, 29, 23, 59, 59)),
}
INVALID_RECORDS_BY_REASON = {
    "layout": ["", "1,a,1", "1,a,1,,", '1,"a,1,', '1,a"b,1,', '1,"a"b,1,', '1, "a",1,'],
    "type": [
        *[
            f"{id_},a,1,"
            for id_ in (" 1", "+1", "1.0", "1e3", "٣", '""', "9223372036854775808")
        ],
        *[f"1,a,{price}," for price in (".5", "5.", "99999999.995", "NaN", "1" * 50)],
        *[
            f"1,a,1,{d} 00:00:00"
            for d in ("2026-02-29", "2026-13-01", "0000-01-01", "2026-1-1")
        ],
        *[
            f"1,a,1,2026-01-01{time}"
            for time in ("", "T00:00:00", " 24:00:00", " 23:59:60")
        ],
        "1,a,1,2026-01-01 00:00:00.1234567",
        "1,a,1,2026-01-01 00:00:00\n",
        "x,too long,1,",
    ],
    "length": ["1,abcdef,1,", ",abcdef,1,"],
    "null_key": [",a,1,"],
}


def parse_lines(spark, lines):
    return parse_records(
        create_stored_df(spark, "line_text string", [(line,) for line in lines]),
        SAMPLE_ENTITY,
    )


def write_export(export_dir, **lines_by_entity):
    export_dir.mkdir()
    for entity in ENTITIES:
        records = lines_by_entity.get(
            entity.name, [format_csv_line({entity.key: n}, entity) for n in (1, 2)]
        )
        if records is not None:
            (export_dir / f"{entity.name}.csv").write_text(
                "\n".join(["header", *records]) + "\n"
            )
    return str(export_dir)


def test_valid_records_parse_to_exact_typed_values(spark):
    parsed_df = parse_lines(spark, VALID_RECORDS)
    assert bag(parsed_df, *SAMPLE_ENTITY.columns, "reason") == bag(
        (*row, None) for row in VALID_RECORDS.values()
    )


def test_invalid_records_report_first_rejection_reason(spark):
    expected = [
        (line, reason)
        for reason, lines in INVALID_RECORDS_BY_REASON.items()
        for line in lines
    ]
    parsed_df = parse_lines(spark, [line for line, _ in expected])
    assert bag(parsed_df, "line_text", "reason") == bag(expected)


def test_skips_only_headers_regardless_of_input_splits(spark, tmp_path):
    record_counts = {"a.csv": 400, "b.csv": 3, "c.csv": 1}
    for filename, count in record_counts.items():
        numbers = [*range(1, count + 1), 1]
        (tmp_path / filename).write_bytes(b"".join(b"%d\r\n" % n for n in numbers))
    expected = bag(
        (str(n),) for count in record_counts.values() for n in [*range(2, count + 1), 1]
    )

    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    records_df = read_records(session, [str(tmp_path)])
    for split_bytes in (500, 170):
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > len(
            record_counts
        )
        assert bag(records_df, "line_text") == expected
    assert "hashpartitioning" not in get_physical_plan(records_df)


def test_quoted_newlines_round_trip_across_input_splits(large, tmp_path):
    texts = [
        "a\nb",
        "\r\n",
        "\n\n",
        "a\r",
        "\r",
        '"\n"',
        '""',
        ' ,"\\',
        "",
        None,
        "é🙂\u2028",
    ]
    rows = [
        (n, text, Decimal("-0.1"), at("03-08 02:30:00.000001"))
        for n, text in enumerate(texts)
    ]
    session = large.newSession()
    for config_key in (HOT_KEY_ROWS.name, "spark.sql.files.openCostInBytes"):
        session.conf.set(config_key, 2)
    write_records(
        create_stored_df(session, SAMPLE_ENTITY.schema, rows * 3).coalesce(2),
        f"{tmp_path}/things",
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", 97)
    records_df = read_records(session, [str(tmp_path)], multiline=True)
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = bag(
        parse_records(records_df, SAMPLE_ENTITY), *SAMPLE_ENTITY.columns, "reason"
    )
    assert actual == bag((*row, None) for row in rows * 3)


def test_unclosed_quote_is_rejected_and_capped_at_max_record_lines(spark, tmp_path):
    (tmp_path / "things.csv").write_text('header\n1,a,,\n2,"b,,\n' + "3,c,,\n" * 5_000)
    records = parse_records(
        read_records(spark, [str(tmp_path)], multiline=True), SAMPLE_ENTITY
    ).collect()
    actual = [(record.reason, record.line_text.count("\n") + 1) for record in records]
    assert bag(actual) == bag([(None, 1), ("layout", MAX_RECORD_LINES)])


def test_invalid_utf8_is_rejected(spark, tmp_path):
    (tmp_path / "things.csv").write_bytes(b"header\n1,caf\xe9,,\n2,caf\xc3\xa9,,\r\n")
    parsed_df = parse_records(read_records(spark, [str(tmp_path)]), SAMPLE_ENTITY)
    assert bag(parsed_df, "name", "reason") == bag([(None, "layout"), ("café", None)])


def test_load_stops_at_first_failure_and_keeps_loaded_tables(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "export", products=["1,,,,,,,", "01,,,,,,,", "2,,,,x,,,"]
    )
    loads = load_export(spark, export_dir, str(tmp_path / "raw"))
    assert [load.status for load in loads] == ["loaded"] * 2 + ["failed"] + [
        "skipped"
    ] * 3
    assert loads[2].faults == {"duplicate_key": 2, "type": 1}
    assert [load.table.versions() for load in loads] == [[1]] * 2 + [[]] * 4
    assert loads[0].table.read().columns == ENTITIES[0].columns
    assert bag(audit_load(spark, loads), "row_count") == bag([(2,)] * 2 + [(0,)] * 4)


def test_reload_overwrites_and_stops_at_missing_table(spark, tmp_path):
    export_dir = write_export(tmp_path / "export", stores=None)
    for _ in range(2):
        loads = load_export(spark, export_dir, str(tmp_path / "raw"))
    assert [load.status for load in loads] == ["loaded", "missing"] + ["skipped"] * 4
    assert loads[0].table.read().count() == 2


def test_every_record_is_either_accepted_or_quarantined(spark, hostile, tmp_path):
    archive_df = Feeds(spark, hostile).table("csv_records")
    routed_ids = bag(
        validate_and_route_records(archive_df, str(tmp_path)).read(), "record_id"
    )
    for entity in ENTITIES:
        routed_ids += bag(
            Table(spark, f"{tmp_path}/accepted/{entity.name}").read(), "record_id"
        )
    assert routed_ids == bag(archive_df.filter("line_no > 1"), "record_id")
