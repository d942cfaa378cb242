"""Small synthetic versions of every table, covering edge cases."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fieldtally.sources.tables import SCHEMAS

NAN = float("nan")

# Daylight saving time starts in New York on this date, skipping 02:00 to 03:00.
T0 = datetime(2024, 3, 10, 1)

_ALL_SCHEMAS = SCHEMAS | {
    "lineitem": "l_orderkey BIGINT, l_line INT, l_price DOUBLE, l_flag STRING, l_at TIMESTAMP_NTZ",
    "customer": "c_custkey BIGINT, c_name STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_price DOUBLE, o_status STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ",
    "documents": "doc_id BIGINT, text STRING, source STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return T0 + timedelta(minutes=minutes, **timedelta_kwargs)


def make_line_rows(
    file_id: int, lines: Sequence[str], start: int = 1, step: int = 1
) -> list[tuple]:
    """Return (file ID, line number, line) rows in reverse line order."""
    return [(file_id, start + index * step, line) for index, line in enumerate(lines)][
        ::-1
    ]


def write(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to a directory as Parquet. Omitted tables are written empty."""
    for name, ddl in _ALL_SCHEMAS.items():
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def rows() -> dict[str, list[tuple]]:
    return (
        _make_file_tables()
        | _make_device_tables()
        | _make_task_tables()
        | _make_warehouse_tables()
    )


def _make_file_tables() -> dict[str, list[tuple]]:
    long_quoted = '"' + 'a""b,' * 20_000 + '"'
    csv_lines = [
        *make_line_rows(
            1,
            ["id,k,k,total_records", "1,x,a,z", "2,x,b,z", "2,x,b,z,extra", "3,,é,z"],
            0,
        ),
        *make_line_rows(
            2, ["k,id,new", "a,1,-1", "b", "", "k,id,new", " a,1.0,😀 "], 7, 2**33
        ),
        *make_line_rows(3, ["only,header"], -5),
        *make_line_rows(
            4, ["", "a,b", '"x,y","say ""hi"""', '"",1', 'x"y,2', '"open,3', "a,b", "4"]
        ),
        *make_line_rows(5, ['bad"header,b', "1,2"]),
        *make_line_rows(
            6,
            [
                "flag,int,dec,day,time,mixed,huge,bad_day,close,blank,late",
                "TRUE,+007,1,2024-02-29,2024-03-10 02:30:00,2024-01-01,1234567890123456789,"
                "2023-02-29,999999999999.000001,,2024-01-01 24:00:00",
                "false,-0,-2.5,0001-01-01,1582-10-10 23:59:59,2024-01-01 00:00:00,1e3,"
                "0000-01-01,999999999999.000004,,2024-01-01 00:00:60",
                ",123456789012345678,0.1234567,,,,NaN,,999999999998.999999,,12\u2028",
            ],
        ),
        *make_line_rows(
            7, ["a.b,`c`,", "\uffff,١٢,\\", "😀,falſe,\t", f"{long_quoted},1,"]
        ),
        *make_line_rows(8, ["n", *map(str, range(45))], 3, 2),
    ]
    txt_lines = [
        *make_line_rows(
            21, ["a  b", "A a ", "", "x\ty", "café cafe\u0301 a,", "a  b"], 0
        ),
        *make_line_rows(
            22, ['\ufeffbom "q" back\\slash a\u00a0b \uffff 😀 \x01 \u2028']
        ),
        *make_line_rows(23, ["", "  "]),
        *make_line_rows(24, ["a b c d e f g h i j k l l gone"]),
        *make_line_rows(25, ["not in the uploads a"]),
    ]
    export_files = [
        (31, ""),
        (32, "\n"),
        (
            33,
            'note,visits,device_id,note\r\nx,-5,d1,"two\r\nlines, ""quoted"""\r\n\r\ny,+5,"",\r',
        ),
        (
            34,
            "\r\radded_on,visits\r2024-02-30,1.0\r2024-02-29,007,extra\r 2024-01-01\n\n",
        ),
        (35, 'device_id,note\nd1,"cut off'),
        (36, 'device_id,note\nd1,"closed"late\n'),
        (37, 'device_id\n""\nback\\slash\nback\\slash\n1234567890123456789\u0085'),
        (38, f'"visits",note\n1234567890123456789,{long_quoted}'),
    ]
    uploads = [
        (1, "data.csv", "text/csv", timestamp_at(0)),
        (2, "data.csv", None, timestamp_at(0)),
        (3, "data.csv", None, timestamp_at(90)),
        (4, "Data.csv", None, timestamp_at(5)),
        (40, "Data.csv", None, timestamp_at(6)),
        (7, "other.csv", None, timestamp_at(1)),
        (6, "other.csv", None, timestamp_at(2)),
        (11, "devices.csv", None, timestamp_at(0)),
        (41, "devices.csv", None, timestamp_at(1)),
        (13, "devices.csv", None, timestamp_at(2)),
        (12, "devices.csv", None, timestamp_at(3)),
        (24, "notes.txt", None, timestamp_at(0)),
        (21, "notes.txt", None, timestamp_at(100)),
        (22, "more.txt", None, timestamp_at(3)),
        (23, "blank.txt", None, timestamp_at(0)),
        (42, "blank.txt", None, timestamp_at(200)),
    ]
    return {
        "csv_lines": csv_lines,
        "txt_lines": txt_lines,
        "export_files": export_files,
        "uploads": uploads,
    }


def _make_device_tables() -> dict[str, list[tuple]]:
    header = "handle,device_id,device_type,device_os,country"
    valid_lines = [
        "h1,d1,phone,os,US",
        "h1,d1,phone,os,US",
        "h-12,d2,tv,os,",
        "-1,d3,tv,,country",
    ]
    ragged_lines = [
        "h9,d2,tv,os,DE",
        "",
        "h1,d9",
        header,
        ",d4,,,,",
        "h1,,a,b,c",
        "h1,d1,phone,os,US",
    ]
    device_lines = [
        *make_line_rows(11, [header, *valid_lines], 0),
        *make_line_rows(13, [header, *reversed(valid_lines)], 5, 3),
        *make_line_rows(12, [header, *ragged_lines]),
        *make_line_rows(14, [header]),
        *make_line_rows(15, ["a,b", "c,d", "h5,d5,tv,os,US"]),
    ]
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    device_records = [
        (1, "h1", "d1", "phone", "os 1", "US", timestamp_at(0), timestamp_at(1)),
        (2, "h2", "d1", "Phone", None, "", timestamp_at(0), timestamp_at(70)),
        (3, "-1", "d1", None, "", None, None, timestamp_at(75)),
        (
            4,
            "h2",
            "d2",
            "tv",
            'q"\\\n\t\x01\x7f😀',
            "US",
            timestamp_at(90) - day,
            timestamp_at(90),
        ),
        (
            5,
            "h-12",
            "d2",
            "tv",
            "\uffff",
            "US",
            timestamp_at(90) - day - microsecond,
            timestamp_at(90),
        ),
        (6, None, "d2", "", "😀", "US", timestamp_at(100) + day, timestamp_at(100)),
        (
            7,
            "",
            "d3",
            "tv",
            "os 2",
            "NA",
            timestamp_at(100) + day + microsecond,
            timestamp_at(100),
        ),
        (8, "h3", "", "tv", "os 2", None, timestamp_at(120), timestamp_at(120)),
        (9, None, None, None, None, None, None, timestamp_at(130)),
        (
            10,
            "d1",
            "h1",
            "tv",
            "os 2",
            "NA",
            timestamp_at(days=3),
            timestamp_at(days=3),
        ),
        (
            11,
            "h4",
            "d6",
            "tv",
            "os 2",
            "NA",
            timestamp_at(days=-2),
            timestamp_at(days=8),
        ),
        (
            -15,
            "h4",
            "d7",
            "watch",
            "new 1",
            "FR",
            timestamp_at(days=9),
            timestamp_at(days=9),
        ),
    ]
    return {
        "device_lines": device_lines,
        "device_records": device_records + device_records[::2],
    }


def _make_task_tables() -> dict[str, list[tuple]]:
    file_ids_by_job_type = {
        "profile": [1, 1, 1, 2, 3, 3, 4, 6, 7, 40, 99, None],
        "extraction": [1, 2, 2, 3, 4, 5, 7, None],
        "wordcount": [21, 21, 21, 22, 23, 42, 1, None],
        "device_report": [11, 11, 12, 13, 14, 15, 41, None],
        "Profile": [1],
    }
    requests = [
        (f"{job_type}-{index}", job_type, file_id, timestamp_at(index // 2 * 20))
        for job_type, file_ids in file_ids_by_job_type.items()
        for index, file_id in enumerate(file_ids)
    ]
    # Most of these results are deliberately malformed.
    results = {
        "profile-0": '{"a": 1, "b": 2, "a": 3, "": -0, "\\u00e9\\ud83d\\ude00\\n": 4}',
        "profile-1": ' {"\\u0061":3,"b":9223372036854775807,'
        '"x\\": 5, \\"y":-9223372036854775808}\n',
        "profile-2": '{"a": 9223372036854775808}',
        "profile-3": "{}",
        "profile-4": '{"' + "n" * 60_000 + '": 1}',
        "profile-6": '{"a": 1} {"b": 2}',
        "profile-7": '{"a": 1.0}',
        "profile-8": "{'a': 1}",
        "wordcount-0": '{"a": 01}',
        "wordcount-1": '{"a": null}',
        "wordcount-3": '[{"a": 1}]',
        "wordcount-4": '{"a": 1,}',
        "device_report-0": '{"a\tb": 1}',
        "device_report-1": '{"a": 1',
        "device_report-3": "10",
    }
    updates = []
    for index, (task_id, result) in enumerate(results.items()):
        finished_at = timestamp_at(60 + index**2, microseconds=index)
        updates += [
            (
                task_id,
                1,
                timestamp_at(index * 5),
                0,
                100,
                "Spark job pending",
                timestamp_at(index * 5),
                None,
            ),
            (task_id, 2, timestamp_at(30 + index * 5), 1, None, "Started", None, ""),
            (task_id, 4, finished_at, 100, None, "Finished", None, result),
        ]
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    updates += [
        ("profile-5", 3, timestamp_at(40) + day, 0, None, "Failed", None, ""),
        (
            "profile-5",
            2,
            timestamp_at(40) + day + microsecond,
            100,
            None,
            "Finished",
            None,
            '{"erased": 1}',
        ),
        ("profile-5", 1, timestamp_at(40), 100, None, "Failed", None, None),
        (
            "profile-9",
            7,
            timestamp_at(80) - microsecond,
            100,
            None,
            "Finished",
            None,
            None,
        ),
        ("profile-9", 9, timestamp_at(120), 1, None, None, None, None),
        ("profile-10", 1, timestamp_at(120), None, None, None, None, None),
        ("wordcount-2", 5, timestamp_at(50), 0, None, "", None, None),
        ("no-request", -1, timestamp_at(300), 100, None, None, None, None),
    ]
    states = [
        ("profile-0", "FAILURE", "two\nlines"),
        ("profile-1", "SUCCESS", None),
        ("profile-5", "SUCCESS", None),
        ("profile-10", "SUCCESS", ""),
        ("profile-11", "FAILURE", None),
        ("wordcount-2", "REVOKED", None),
        ("wordcount-5", "failure", "not the same state"),
    ]
    poll_events = [
        ("profile-0", timestamp_at(minute))
        for minute in (-1, 0, 29, 30, 30, 59, 60, 600)
    ]
    poll_events += [
        ("profile-5", timestamp_at(41)),
        ("profile-5", timestamp_at(days=2)),
        ("profile-10", timestamp_at(120)),
    ]
    poll_events += [
        ("PROFILE-0", timestamp_at(600)),
        ("profile-0 ", timestamp_at(600)),
        ("zzz", timestamp_at(600)),
    ]
    polls = [(poll_id, *poll) for poll_id, poll in enumerate(poll_events)]
    return {
        "task_requests": requests + requests[::3],
        "status_updates": updates + updates[::4],
        "task_states": states,
        "status_polls": polls + polls[::5],
    }


def _make_warehouse_tables() -> dict[str, list[tuple]]:
    epoch = datetime(1970, 1, 1)
    return {
        "lineitem": [
            (2**62, 0, 0.0, "", epoch),
            (2**62 + 1, None, -0.0, None, None),
            (0, 1, NAN, "a", timestamp_at(90)),
            (0, 1, -NAN, "a ", timestamp_at(150)),
            (0, 1, None, "A", timestamp_at(90, microseconds=1)),
        ],
        "customer": [
            (1, "x" * 5000 + "a"),
            (2, "x" * 5000 + "b"),
            (3, "x" * 5000 + "a"),
        ],
        "orders": [
            (1, 1, NAN, "a"),
            (2, 1, NAN, "b"),
            (3, None, 0.0, "a"),
            (4, None, -0.0, None),
        ],
        "events": [
            (1, timestamp_at(90)),
            (1, timestamp_at(90)),
            (2, timestamp_at(150)),
            (3, None),
        ],
        "documents": [
            (1, "a  b\nA a \n\nx\ty\r\ncafé a,\rb", "one"),
            (2, "a\r\r\n\n\ronly", None),
            (3, "a\r\r\n\n\ronly", None),
            (4, "", "blank"),
            (5, None, "blank"),
            (6, "b own", ""),
        ],
        "embeddings": [
            (1, [0.0, NAN, None]),
            (2, [-0.0, -NAN, None]),
            (3, [None, NAN, 0.0]),
            (4, []),
            (5, None),
        ],
    }
