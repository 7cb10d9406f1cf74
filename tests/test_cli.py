"""End-to-end CLI tests, from landing files to the outbox."""

from datetime import date
from pathlib import Path

import pytest

from kudoscope import Landing, Warehouse, catalog
from kudoscope.cli import main
from kudoscope.sources.outbox import Outbox
from tests.samples import CUTOFF
from tests.support import (
    collect_multiset,
    create_df,
    notes_body,
    collect_rows,
    reactions_body,
    run_statement,
)

RULE_ARGS = ["--as-of", "2024-01-30", "--follow-threshold", "0"]


@pytest.fixture
def fresh_store(spark, tmp_path):
    """Create a warehouse with only config tables and one landed response of each type."""
    warehouse = Warehouse(spark, tmp_path)
    landing = Landing(spark, f"{tmp_path}/landing")
    for spec, records in [
        (catalog.INSTANCE_CONFIG, [("home", "h", True, "me", "regulars")]),
        (catalog.EXCLUDED_USERS, []),
    ]:
        warehouse.table(spec).save(create_df(spark, spec.schema, records))
    for spec, key, body in [
        (
            catalog.NOTE_RESPONSES,
            "me",
            notes_body(("n1", "hello", "2024-01-29T00:00:00Z")),
        ),
        (catalog.REACTION_RESPONSES, "n1", reactions_body(("u1", "ann"))),
    ]:
        landing.land(spec, create_df(spark, spec.schema, [(key, 200, body, CUTOFF)]))
    return warehouse


@pytest.mark.parametrize(
    "command", ["job cycle", "job incremental-cycle", "stream monitor"]
)
def test_first_run_succeeds_without_existing_data_tables(spark, fresh_store, command):
    main([fresh_store.root, *command.split(), *RULE_ARGS], spark)

    outbox = Outbox(fresh_store, date(2024, 1, 30)).read()
    assert sorted(collect_rows(outbox, "action", "userid")) == [
        ("follow", "u1"),
        ("list_add", "u1"),
    ]


@pytest.mark.parametrize(
    "command", ["query reaction_feed", "dry-run stream_reactor_totals"]
)
def test_falls_back_to_landing_files_when_archive_is_missing(
    spark, fresh_store, capsys, command
):
    main([fresh_store.root, *command.split()], spark)

    assert "u1" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "value", "shown_again"),
    [
        ("classify", "n1", False),
        ("note-edits", "hello", True),
        ("user-directory", "ann", True),
    ],
)
def test_job_reads_each_landing_file_once(
    spark, fresh_store, capsys, job, value, shown_again
):
    main([fresh_store.root, "job", job], spark)
    assert value in capsys.readouterr().out
    # Corrupt the files so that a second read would fail checksum validation.
    for file in Path(fresh_store.landing.root).glob("*/*/part-*"):
        file.write_text("damaged")

    main([fresh_store.root, "job", job], spark)
    assert (value in capsys.readouterr().out) == shown_again


def test_erase_writes_new_folder_without_erased_users(spark, messy_folder, tmp_path):
    main(
        [
            messy_folder,
            "erase",
            f"{messy_folder}/excluded_users.parquet",
            str(tmp_path),
        ],
        spark,
    )

    users = collect_multiset(Warehouse(spark, tmp_path).reactions(), "userid")
    assert ("u1",) in users and ("u3",) not in users


def test_query_writes_full_result_to_output(spark, messy_folder, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            messy_folder,
            "query",
            "follow_candidates",
            *RULE_ARGS,
            "--output",
            output_path,
        ],
        spark,
    )

    assert collect_multiset(spark.read.parquet(output_path)) == collect_multiset(
        run_statement("recent_user_counts", messy_folder)
    )


def test_sql_command_prints_result(spark, messy_folder, capsys):
    query = "SELECT DISTINCT upper(host) FROM reactionlist WHERE host = :host"
    main([messy_folder, "sql", query, "--param", "host", "far.example"], spark)

    assert "FAR.EXAMPLE" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [([], "no table notelist"), (["--min-share", "5"], "fraction")],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit) as exc_info:
        main([str(tmp_path), "query", "store_audit", *options], spark)

    assert exc_info.value.code != 0 and message in capsys.readouterr().err
