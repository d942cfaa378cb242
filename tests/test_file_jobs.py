"""Tests for file-based jobs and their CLI commands."""

import json
from pathlib import Path

import pytest

from fieldtally.cli import main
from fieldtally.jobs import column_profile, device_report, word_count
from fieldtally.jobs.device_load import DeviceTable
from fieldtally.jobs.extraction import Extracts
from fieldtally.jobs.status_table import StatusTable
from fieldtally.sinks.reports import read_report
from tests.awkward_tables import timestamp_at
from tests.compare import assert_rows
from tests.frames import make_df, make_lines_df
from tests.stops import SimulatedCrash, stop_before_commit


@pytest.fixture
def run(spark, tmp_path, store, capsys):
    """Run a CLI command on a file containing the given text and return its exit code and stdout."""

    def run_command(command, text, *arguments):
        (tmp_path / "input.txt").write_bytes(text.encode())
        exit_code = main(
            [command, str(tmp_path / "input.txt"), *arguments, "--store", store]
        )
        return exit_code, capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("text", "result"),
    [
        ('b,a\n"x,y",1\n"x,z",1\n2,\n', '{"total_records":4,"b":3,"a":4}'),
        ("k,total_records,k\n1,z,x\n2,z,x\n", '{"total_records":2,"k":2}'),
        ("a,b\n\n1,2\n", ""),
        ("", ""),
    ],
)
def test_profile_command(run, text, result):
    exit_code, output = run("profile", text, "t1")
    assert exit_code == (0 if result else 1)
    if output:
        assert json.loads(output)["result"] == result


def test_task_records_each_status_transition(spark, run, store):
    _, output = run("device-report", "h,d,t,o,c\n-1,d2,t,,c,extra\n", "t1")
    assert list(json.loads(json.loads(output)["result"]).values()) == [2, 1, 2, 1, 2, 1]
    history = StatusTable(spark, store).written_since(0).orderBy("last_seq").collect()
    assert [(record.progress, record.total, record.status) for record in history] == [
        (0, 100, "Spark job pending"),
        (1, 100, "Spark job started..."),
        (100, 100, "Spark job finished..."),
    ]
    assert len({record.start_time for record in history} - {None}) == 1


def test_unreadable_file_is_recorded_as_failure(spark, store, capsys):
    assert main(["word-count", f"{store}/absent.txt", "t1", "--store", store]) == 1
    assert main(["status", "t1", "--store", store]) == 1
    record = json.loads(capsys.readouterr().out)
    assert (record["progress"], record["status"], record["result"]) == (0, "Failed", "")
    assert main(["status", "unknown", "--store", store]) == 1


@pytest.mark.parametrize("command", ["profile", "word-count", "device-report"])
@pytest.mark.parametrize("arguments", [[], ["a.csv"], ["", "t1"], ["a.csv", "../t1"]])
def test_missing_or_unsafe_arguments_are_rejected(store, command, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([command, *arguments, "--store", store])
    assert exc_info.value.code == 2 and not Path(store).exists()


def test_rerun_after_crash_overwrites_only_that_task(spark, store):
    lines_df = make_lines_df(spark, {1: ["a", "b"], 2: ["c"]})
    schema = "task_id STRING, file_id BIGINT"
    column_profile.run_tasks(
        make_df(spark, schema, [("t1", 1), ("t2", 1)]), lines_df, store
    )
    rerun_tasks_df = make_df(spark, schema, [("t2", 2)])
    with stop_before_commit(store, after=2), pytest.raises(SimulatedCrash):
        column_profile.run_tasks(rerun_tasks_df, lines_df, store)
    status_table = StatusTable(spark, store)
    expected_t1 = ("t1", "Finished", '{"total_records":2,"a":2}')
    columns = ["task_id", "status", "result"]
    assert_rows(
        status_table.read().select(columns), [expected_t1, ("t2", "Started", "")]
    )
    column_profile.run_tasks(rerun_tasks_df, lines_df, store)
    expected_t2 = ("t2", "Finished", '{"total_records":1,"c":1}')
    assert_rows(status_table.read().select(columns), [expected_t1, expected_t2])


def test_word_count_rerun_overwrites_task_counts_and_report(spark, run, store):
    for text, task_id in [("old words", "t1"), ("Hi  you?\nHi", "t2"), ("", "t1")]:
        assert run("word-count", text, task_id)[0] == 0
    counts_df = word_count.counts_table(spark, store).read()
    assert_rows(counts_df, [("t2", "Hi", 2), ("t2", "", 1), ("t2", "you?", 1)])
    assert_rows(
        read_report(spark, f"{store}/reports/t2"), zip(["Hi: 2", ": 1", "you?: 1"])
    )
    assert_rows(read_report(spark, f"{store}/reports/t1"), [])


@pytest.mark.parametrize(
    "names", [("dt=1/a.csv", "dt=2/a.csv"), ("top.csv", "sub/deep/a.csv")]
)
def test_jobs_read_partitioned_and_nested_directories(spark, tmp_path, store, names):
    for name in (*names, "_SUCCESS"):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(f"h,d,t,o,c\n{name},two words,t,o,c\n")
    input_dir = str(tmp_path / "in")
    expected_prefixes = {
        column_profile: '{"total_records":4,"h":3,',
        device_report: '{"total_records":4,',
        word_count: '{"total_tokens":6,',
    }
    for job, prefix in expected_prefixes.items():
        assert (
            job.run_file(spark, input_dir, "t1", store)
            .first()
            .result.startswith(prefix)
        )
    extracts = Extracts(spark, store)
    extracts.load_location(input_dir)
    assert_rows(extracts.cells().where("position = 0").select("cell"), zip(names))


def test_hidden_input_file_fails_task(spark, tmp_path, store):
    (tmp_path / "_notes.txt").write_text("some words")
    assert (
        main(["word-count", str(tmp_path / "_notes.txt"), "t1", "--store", store]) == 1
    )
    assert StatusTable(spark, store).read().first().status == "Failed"


def test_batch_tasks_produce_text_reports_and_exportable_counts(spark, tmp_path, store):
    lines_df = make_lines_df(spark, {1: ["a b a"], 2: ["c"]})
    schema = "task_id STRING, file_id BIGINT"
    for tasks in [("t1", 1), ("t2", 1), ("failed", None)], [("t2", 2)]:
        word_count.run_tasks(make_df(spark, schema, tasks), lines_df, store)
    status_df = StatusTable(spark, store).read()
    for task_id, counts in {"t1": {"a": 2, "b": 1}, "t2": {"c": 1}}.items():
        result = json.loads(
            status_df.where(status_df.task_id == task_id).first().result
        )
        report = "".join(
            part.read_text() for part in Path(store, result["report"]).glob("*.txt")
        )
        assert sorted(report.splitlines()) == [
            f"{word}: {n}" for word, n in counts.items()
        ]
        assert (
            main(["export-counts", task_id, str(tmp_path / task_id), "--store", store])
            == 0
        )
        assert_rows(
            spark.read.json(str(tmp_path / task_id), "word STRING, n INT"),
            counts.items(),
        )
    counts_df = word_count.fetch_counts(status_df, store).select("task_id", "word")
    assert_rows(counts_df, [("t1", "a"), ("t1", "b"), ("t2", "c")])
    assert (
        main(["export-counts", "failed", str(tmp_path / "none"), "--store", store]) == 1
    )


def test_status_command_merges_queue_state(spark, run, tmp_path, store, capsys):
    states = [("t1", "SUCCESS", None), ("t2", "FAILURE", "out of memory")]
    make_df(spark, "task_states", states).write.parquet(
        str(tmp_path / "task_states.parquet")
    )
    patches = [
        (task_id, 1, timestamp_at(), 100, 100, "Finished", timestamp_at(), "{}")
        for task_id in ("t1", "t2", "t3")
    ]
    StatusTable(spark, store).apply(make_df(spark, "status_updates", patches))

    def get_status(task_id, expected_exit_code):
        assert (
            main(["status", task_id, "--store", store, "--queue", str(tmp_path)])
            == expected_exit_code
        )
        return json.loads(capsys.readouterr().out)

    assert (
        get_status("t1", 0).items()
        >= {"state": "SUCCESS", "progress": 100, "result": "{}"}.items()
    )
    assert get_status("t3", 0).items() >= {"state": None, "status": "Finished"}.items()
    expected_failure = {
        "state": "FAILURE",
        "progress": 1,
        "total": 1,
        "status": "out of memory",
    }
    assert get_status("t2", 1) == {"task_id": "t2", **expected_failure, "found": True}


def test_extracted_file_reads_back_as_table(spark, run, store):
    extracts = Extracts(spark, store)
    extracts.load(make_lines_df(spark, {1: ["other", "kept"], 2: ["header,only"]}))
    # The unbalanced quotes are deliberate.
    run("extract", 'old\n"gone\n')
    run("extract", '\nid,"a.b",id\n1,"x,""y""",\nbad"line\n2\n')
    quarantined_rows = extracts.quarantine().collect()
    assert [row[1:] for row in quarantined_rows] == [(4, 'bad"line', "malformed_line")]
    extracted_df = extracts.as_table(quarantined_rows[0].file_id)
    assert extracted_df.columns == ["id", "a.b", "id"]
    assert_rows(extracted_df, [("1", 'x,"y"', None), ("2", None, None)])
    assert_rows(extracts.as_table(1), [("kept",)])
    assert extracts.as_table(2).columns == ["header", "only"]


def test_reloading_device_file_overwrites_its_rows(spark, run, store):
    device_table = DeviceTable(spark, store)
    device_table.load(make_lines_df(spark, {1: ["h,d,t,o,c", "other,d1,t,o,c"]}))
    run("load-devices", "h,d,t,o,c\nold,d2,t,o,c\nshort\n")
    assert_rows(device_table.quarantine().drop("file_id"), [(3, "short")])
    with stop_before_commit(store), pytest.raises(SimulatedCrash):
        run("load-devices", "h,d,t,o,c\nlost,d2,t,o,c\n")
    assert_rows(device_table.devices().select("handle"), zip(["other", "old"]))
    run("load-devices", "h,d,t,o,c\nnew,d2,t,o,c\n")
    assert_rows(device_table.table.read().select("handle"), zip(["other", "new"]))


@pytest.mark.parametrize("text", ["", "h,d,t,o,c\n"])
def test_reloading_device_file_without_records_deletes_its_rows(
    spark, run, store, text
):
    run("load-devices", "h,d,t,o,c\nold,d2,t,o,c\n")
    run("load-devices", text)
    assert_rows(DeviceTable(spark, store).table.read(), [])


def test_builtin_queries_can_be_listed_and_run(spark, awkward_dir, store, capsys):
    assert main(["queries"]) == 0
    assert "missing_counts" in capsys.readouterr().out
    assert main(["query", "row_count", awkward_dir, "--output", store]) == 0
    assert_rows(spark.read.parquet(store), [(18,)])
