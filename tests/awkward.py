"""Generate a small edge-case dataset for tests. All data, including corrupt lines, is synthetic.

The data is skewed: one model has a third of the runs, one run is duplicated 100 times, and one run
accounts for a third of the reviews, corrections and evaluations.
"""

import json
import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from runsieve.schema import CSV_HEADER, NUMERIC_COLUMNS, RUN_TYPES
from tests.support import run

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_ARROW_TYPES = {"string": _TEXT, "int": pa.int32(), "double": _DOUBLE}
_RUN_FIELDS = {name: _ARROW_TYPES[dtype] for name, dtype in RUN_TYPES.items()}

SCHEMAS = {
    "training_runs": _RUN_FIELDS,
    "run_csv_lines": {"file_id": _LONG, "line_no": pa.int32(), "line_text": _TEXT},
    "run_uploads": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "uploaded_at": _TIME,
        "size_bytes": _LONG,
    },
    "run_corrections": {
        "change_id": _LONG,
        "changed_at": _TIME,
        "change_kind": _TEXT,
        **_RUN_FIELDS,
    },
    "run_reviews": {
        "review_id": _LONG,
        "run_id": _TEXT,
        "reviewed_at": _TIME,
        "verdict": _TEXT,
    },
    "model_metrics": {
        "eval_id": _LONG,
        "model_name": _TEXT,
        "run_id": _TEXT,
        "environment": _TEXT,
        "evaluated_at": _TIME,
        "received_at": _TIME,
        "metrics": pa.struct(
            {"accuracy": _DOUBLE, "loss": _DOUBLE, "latency_ms": _DOUBLE}
        ),
        "tag_list": pa.list_(_TEXT),
    },
    "metric_json_lines": {"line_id": _LONG, "line_text": _TEXT},
    "metric_limits": {
        "limit_id": _LONG,
        "model_name": _TEXT,
        "metric": _TEXT,
        "lower_limit": _DOUBLE,
        "upper_limit": _DOUBLE,
        "valid_from": _TIME,
        "valid_to": _TIME,
    },
    "events": {"event_id": _LONG, "event_type": _TEXT, "value": _DOUBLE},
    "lineitem": {
        "l_orderkey": pa.int64(),
        "l_linenumber": pa.int32(),
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], pa.float64()
        ),
    },
    "orders": {
        "o_orderkey": _LONG,
        "o_custkey": _LONG,
        "o_orderstatus": _TEXT,
        "o_totalprice": _DOUBLE,
    },
}

MODELS = ["ranker"] * 5 + [
    "Ranker",
    " ranker ",
    "",
    None,
    None,
    'a,"b"',
    "模型",
    "line\nbreak",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-09 02:30:00",
    "2025-04-01 00:00:00",
    "2025-07-01 00:00:00",
    "2025-07-01T00:00:00",
    "2025-07-01 24:00:00",
    "2025-7-1 0:00:00",
    "2000-01-01 00:00:00",
    "01/07/2025 10:00",
]
FAULTS = [
    {"cost_usd": 4000.0},
    {"cost_usd": 1500.0},
    {"accuracy": 0.999, "loss": 0.01},
    {"accuracy": 0.9995, "loss": 0.001},
    {"accuracy": -0.3, "cost_usd": 3000.0},
    {"training_hours": 300.0},
    {"training_hours": 0.0, "cost_usd": -0.0},
    {"dataset_size": 12},
]
EDGE_CASE_FIELDS = [
    "",
    "nan",
    "inf",
    "1e400",
    "1e-05",
    " 7",
    "+7",
    "7.",
    ".5",
    "1d",
    "3000000000",
    "٣",
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp near a month boundary, so the data has ties and bursts."""
    return datetime(2025, rng.randint(1, 12), 1) + timedelta(
        hours=3 * rng.randint(-8, 8)
    )


def _random_run(rng: random.Random, run_number: int) -> dict:
    size = rng.randint(30_000, 400_000)
    epochs = rng.randint(5, 60)
    memory = rng.choice([8, 24, 80])
    hours = round(size * epochs / memory**0.5 / 1e5 * rng.lognormvariate(0, 0.2), 2)
    accuracy = round(rng.gauss(0.72, 0.09), rng.choice([1, 4, 4]))
    row = run(
        run_number,
        run_timestamp=(
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else str(_random_timestamp(rng))
        ),
        model_name=rng.choice(MODELS),
        framework=rng.choice(["loom", "loom", "Loom", "weft", None]),
        dataset_size=size,
        training_hours=hours,
        gpu_memory_gb=memory,
        accuracy=accuracy,
        loss=round(1 - accuracy + rng.gauss(0, 0.02), 4),
        num_epochs=epochs,
        batch_size=rng.choice([16, 32]),
        cost_usd=round(2 * hours * memory**0.5 * rng.lognormvariate(0, 0.15), 2),
    )
    if rng.random() < 0.15:
        row |= rng.choice(FAULTS)
    if rng.random() < 0.25:
        column = rng.choice(NUMERIC_COLUMNS)
        non_finite = (
            [math.nan, math.inf, -math.inf] if RUN_TYPES[column] == "double" else []
        )
        row[column] = rng.choice([None, *non_finite])
    return row


def _csv_lines(rng: random.Random) -> list[dict]:
    header = ",".join(CSV_HEADER)
    first_lines = [
        header,
        f"\N{BOM}{header}\r",
        "",
        "  \r",
        "run-99999,no header",
        header,
    ]
    bad_lines = [
        "",
        "   ",
        "\r",
        "\t",
        header,
        "run-1,2025",
        ",,,,,,,,,,,,",
        "a\r\r",
        "#1,2",
    ]
    rows = []
    for file_id, first_line in enumerate(first_lines, 1):
        lines = [first_line]
        for _ in range(rng.randint(30, 50) if file_id < 6 else 0):
            values = _random_run(rng, rng.randint(650, 800)).values()
            fields = [
                "" if value is None else str(value).replace("\n", " ")
                for value in values
            ]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            line = ",".join(fields) + rng.choice(["", "\r", "\r", "\r", ",extra"])
            lines.append(rng.choice(bad_lines) if rng.random() < 0.15 else line)
        rows += [
            {"file_id": file_id, "line_no": 2 * offset + file_id, "line_text": text}
            for offset, text in enumerate(lines)
        ]
    return rows


def _random_evaluation(rng: random.Random, eval_id: int, training_run: dict) -> dict:
    eval_time = _random_timestamp(rng)
    if training_run["run_timestamp"] not in EDGE_CASE_TIMESTAMPS:
        delay = timedelta(hours=rng.choice([-1, 0, 30, 168, 169]))
        eval_time = datetime.fromisoformat(training_run["run_timestamp"]) + delay
    accuracy = rng.choice([None, math.nan, *[round(rng.gauss(0.65, 0.1), 4)] * 10])
    metrics = {
        "accuracy": accuracy,
        "loss": rng.choice([None, 0.3, 0.45]),
        "latency_ms": 20.0,
    }
    return {
        "eval_id": eval_id,
        "model_name": rng.choice(MODELS),
        "run_id": rng.choice([None, "run-unknown", *[training_run["run_id"]] * 4]),
        "environment": rng.choice(["production", "production", "Production", None]),
        "evaluated_at": None if rng.random() < 0.05 else eval_time,
        "received_at": eval_time
        + timedelta(hours=24, microseconds=rng.choice([-9e10, -1, 0, 1])),
        "metrics": None if rng.random() < 0.05 else metrics,
        "tag_list": rng.choice([None, [], ["b", "a"]]),
    }


def _json_lines(evaluations: list[dict]) -> list[str]:
    lines = [
        json.dumps(row, default=str).replace("NaN", '"pending"') for row in evaluations
    ]
    return [*lines, lines[0], lines[1][:40], "", "{}", "[{}]", "null", "WARN stalled"]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    runs = [_random_run(rng, number) for number in range(700)]
    drift_fields = {"model_name": "slumping", "run_timestamp": None}
    runs += [
        run(900 + i, **drift_fields, accuracy=0.5 if i % 11 > 6 else 0.8)
        for i in range(22)
    ]

    def sample_skewed_run() -> dict:
        return runs[3] if rng.random() < 1 / 3 else rng.choice(runs)

    corrections = [
        {
            "change_id": change_id,
            "changed_at": datetime(2025, 6, rng.randint(1, 3)),
            "change_kind": rng.choice(["upsert", "upsert", "delete", "Upsert"]),
            **_random_run(rng, 0),
            "run_id": rng.choice(
                [sample_skewed_run()["run_id"], f"run-{rng.randint(680, 720):05d}"]
            ),
        }
        for change_id in range(200)
    ]
    reviews = [
        {
            "review_id": review_id,
            "run_id": rng.choice(["run-unknown", *[sample_skewed_run()["run_id"]] * 9]),
            "reviewed_at": datetime(2025, rng.randint(9, 11), 1),
            "verdict": rng.choice(["normal", "normal", "Normal", "runaway_cost", None]),
        }
        for review_id in range(600)
    ]
    evaluations = [
        _random_evaluation(rng, eval_id, sample_skewed_run()) for eval_id in range(400)
    ]
    april = datetime(2025, 4, 1)
    july = datetime(2025, 7, 1)
    limits = [
        (None, "cost_usd", 0.0, 400.0, None, july),
        (None, "cost_usd", None, 300.0, april, None),
        (None, "accuracy", 0.9, 0.6, None, None),
        ("ranker", "loss", 0.2, None, april, july),
        ("", "dataset_size", 50_000.0, None, None, None),
        ("ranker", "training_hours", None, 1.0, july, april),
        ("ranker", "num_epochs", None, 1.0, None, None),
        ("nobody", "loss", None, None, None, None),
    ]
    events = [
        {
            "event_id": i // 2,
            "event_type": rng.choice(["a", "A", None]),
            "value": rng.expovariate(),
        }
        for i in range(600)
    ]
    for value in (0.1, 0.1, math.nan, None):
        events.append({"event_id": 1, "event_type": "flat", "value": value})
    file_sizes = {1: None, 2: 5, 6: len(",".join(CSV_HEADER)) + 1, 9: 100}
    tables = {
        "training_runs": runs + rng.choices(runs, k=30) + [runs[5]] * 100,
        "run_csv_lines": _csv_lines(rng),
        "run_uploads": [
            {
                "file_id": file_id,
                "file_name": "runs.csv",
                "uploaded_at": july,
                "size_bytes": size,
            }
            for file_id, size in file_sizes.items()
        ],
        "run_corrections": corrections + corrections[:20],
        "run_reviews": reviews,
        "model_metrics": evaluations + evaluations[:30],
        "metric_json_lines": [
            {"line_id": line_id, "line_text": text}
            for line_id, text in enumerate(_json_lines(evaluations[:80]))
        ],
        "metric_limits": [
            dict(zip(SCHEMAS["metric_limits"], (i, *limit)))
            for i, limit in enumerate(limits)
        ],
        "events": events + events[:40],
        "lineitem": [
            {"l_orderkey": i, "l_linenumber": i**4, "l_tax": 0.1} for i in range(30)
        ],
        "orders": [
            dict(zip(SCHEMAS["orders"], (2**40 + i, i or None, status, i / 3)))
            for i, status in enumerate(MODELS)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_folder(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write one Parquet file per table in SCHEMAS. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)
