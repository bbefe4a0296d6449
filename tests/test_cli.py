"""End-to-end CLI tests, from publishing saved responses to auditing a namespace."""

import os
import signal
import threading
import time
from pathlib import Path

import pytest

from rollcall.catalog import discover_jobs, get_job_summary
from rollcall.cli import main
from rollcall.session import RECOMMENDED_SETTINGS, get_session
from rollcall.streaming.layers import Layers
from tests.support import append_input_file, event, payload, record, response, settings


@pytest.fixture(autouse=True)
def restored_settings(spark):
    with settings(spark, {name: spark.conf.get(name) for name in RECOMMENDED_SETTINGS}):
        yield


def test_publish_run_watch_and_audit_end_to_end(tmp_path, capsys):
    def publish(user_id):
        append_input_file(
            tmp_path,
            "api_responses",
            [response({"results": [payload(user_id)]}, ord(user_id))],
        )
        return main(
            [
                "publish",
                *topic_args,
                f"--responses={tmp_path}/api_responses.parquet",
                f"--progress={tmp_path}/sent",
            ]
        )

    topic_args = [f"--folder={tmp_path}/topic"]
    layer_args = [*topic_args, f"--namespace={tmp_path}/layers"]
    assert (
        publish("a")
        == main(["run", *layer_args])
        == main(["watch", *layer_args])
        == main(["audit", *layer_args])
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "backlog_rows" in stdout
        and "gold_geography_state" in stdout
        and "FAIL" not in stdout
    )
    main(
        [
            "sql",
            f"--namespace={tmp_path}/layers",
            "SELECT 'id ' || user_id FROM gold_customers",
        ]
    )
    assert "id a" in capsys.readouterr().out
    publish("b")
    assert main(["audit", *layer_args]) == 1


def test_continuous_run_shuts_down_gracefully_on_sigterm(spark, tmp_path):
    append_input_file(tmp_path, "topic_records", [record(payload("a"))])
    layers = Layers(spark, tmp_path / "layers")

    def send_sigterm_after_first_commit():
        deadline = time.monotonic() + 120
        try:
            while not layers.geography.version() and time.monotonic() < deadline:
                time.sleep(0.2)
        finally:
            if signal.getsignal(signal.SIGTERM) is signal.default_int_handler:
                os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_after_first_commit, daemon=True).start()
    run_args = [
        f"--folder={tmp_path}/topic_records.parquet",
        f"--namespace={layers.namespace}",
        "--interval=1 second",
    ]
    assert main(["run", *run_args]) == 0
    assert not spark.streams.active and layers.geography.state().count() == 1


def test_lists_and_runs_jobs_and_reports_leftovers(spark, sample_dir, tmp_path, capsys):
    main(["jobs"])
    assert "profile_quality" in capsys.readouterr().out
    refresh_args = [
        "job",
        "profile_quality",
        f"--data-dir={sample_dir}",
        f"--target={tmp_path}/view",
    ]
    for output_name in ("first", "second"):
        main([*refresh_args, f"--output={tmp_path}/{output_name}"])
    assert (
        "profile_completeness_score" in spark.read.parquet(f"{tmp_path}/second").columns
    )
    main(["leftovers", f"{tmp_path}/view"])
    assert len(capsys.readouterr().out.splitlines()) == 1
    with pytest.raises(SystemExit, match="stores no tables"):
        main(
            [
                "job",
                "top_cities",
                f"--data-dir={sample_dir}",
                f"--target={tmp_path}/none",
            ]
        )


def test_job_accepts_command_line_parameters(spark, tmp_path):
    append_input_file(
        tmp_path,
        "profile_events",
        [event("known", 0, 0, processed=60), event("later", 0, 1, processed=61)],
    )
    as_of_args = [
        "job",
        "customers_as_of",
        f"--data-dir={tmp_path}",
        f"--output={tmp_path}/then",
    ]
    main([*as_of_args, "--set=moment=2025-03-31T00:01:00"])
    assert [
        row.user_id for row in spark.read.parquet(f"{tmp_path}/then").collect()
    ] == ["known"]
    with pytest.raises(SystemExit, match="This job has: moment"):
        main([*as_of_args, "--set=limit=3"])


def test_recommended_settings_do_not_override_existing_config(spark):
    spark.conf.unset("spark.sql.parquet.compression.codec")
    session = get_session()
    assert session.conf.get("spark.sql.parquet.compression.codec") == "zstd"
    assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"


def test_documented_job_list_is_up_to_date():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, job in discover_jobs().items():
        assert (
            f"| `{name}`" in jobs_doc
            and get_job_summary(job).replace("``", "`") in jobs_doc
        )
