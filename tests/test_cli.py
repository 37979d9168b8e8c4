import pytest

from caselake.cli import COMMANDS, build_parser, main
from caselake.schema import PROGRAMS
from caselake.sources.store import TableStore


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in COMMANDS)


def test_passes_options_to_job_and_writes_output(spark, awkward_dir, target):
    options = [
        "--term",
        "okafor",
        "--limit",
        "2",
        "--format",
        "csv",
        "--output",
        str(target),
    ]
    main(["search_clients", str(awkward_dir), *options])
    (output_file,) = target.glob("*.csv")
    header, *records = output_file.read_text(encoding="utf-8").splitlines()
    assert header.startswith('"client_id","result_no"') and len(records) == 2


def test_streaming_job_publishes_to_target(spark, awkward_dir, target, capsys):
    main(
        [
            "stream_org_monthly",
            str(awkward_dir),
            f"--target={target}",
            "--files-per-batch=1",
        ]
    )
    assert "total_hours" in capsys.readouterr().out
    assert "org_monthly" in TableStore(spark, target)


def test_write_job_requires_target(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["create_clients", str(awkward_dir)])
    assert "--target" in capsys.readouterr().err


def test_overlay_overrides_source_table(spark, awkward_dir, target, capsys):
    command = ["active_programs", str(awkward_dir), "--overlay", str(target)]
    with pytest.raises(SystemExit, match="nothing has been published"):
        main(command)
    with TableStore(spark, target).publish() as draft:
        draft.replace(
            "programs", spark.createDataFrame([(1, "Newer", True)], PROGRAMS.ddl)
        )
    main(command)
    assert "Newer" in capsys.readouterr().out
