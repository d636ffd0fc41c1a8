"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import legacy_pickle, table_like, write_part_files

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 3, 20, 12)
# This hour is skipped when daylight saving time starts in North America.
DST_GAP_HOUR = datetime(2024, 3, 10, 2)
HALF_HOUR = timedelta(minutes=30)

CELLS = [
    " 130 ",
    "+130",
    "0130",
    "1.3e2",
    "130.",
    ".13E+3",
    "",
    "?",
    " ?",
    "NaN",
    "inf",
    "1e999",
    "12,5",
    "95f",
]
CELLS += [
    "0x5A",
    "１２０",
    "130\n",
    "\t130",
    "1 30",
    ".",
    "1e",
    "1.2.3",
    "--1",
    "1_0",
    None,
]
NAMES = [
    "",
    "?",
    " ? ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
]
NAMES += [
    "mac\rline",
    "  padded  ",
    "Škoda 車 🚗",
    "x" * 30_000,
    "# no comment",
    "row_id,mpg",
    "\n",
    "null",
    None,
]

RECORD = "20,4,100,90,2500,15,80,1,"
LINES = [
    None,
    "",
    RECORD,
    RECORD[:-1],
    RECORD + "a,b",
    RECORD + '"a,b"',
    RECORD + '"open',
    RECORD + 'in"side',
]
LINES += [
    RECORD + '"a""b"',
    RECORD + '"a"b',
    RECORD + ' "a"',
    RECORD + '""',
    RECORD + '"?"',
    RECORD + "end\n",
]
LINES += [
    RECORD + '"a"\n',
    RECORD + '"a\\"',
    RECORD + '"' + '""x' * 20_000 + '"',
    RECORD.replace(",", ";"),
    ",,,,,,,,",
]
LINES += [
    '"20","8.0"," 100 ",?,2500,15,8e1,2,x',
    "20,4.5,100,90,2500,15,2147483648,-2147483648,x",
]
LINES += ["?,six,1,2,3,4,5,6,7"]


def _make_image_pixels(seed: int, **overrides: int | None) -> list[int | None]:
    pixels = np.random.default_rng(seed).integers(0, 256, 3072).tolist()
    return [
        overrides.get("first", pixels[0]),
        *pixels[1:-1],
        overrides.get("last", pixels[-1]),
    ]


def make_batch_bytes(n_images: int, seed: int = 0, **overrides: object) -> bytes:
    data = np.random.default_rng(seed).integers(
        0, 256, (n_images, 3072), dtype=np.uint8
    )
    content = {"data": data, "labels": [i % 10 for i in range(n_images)]} | overrides
    return legacy_pickle(
        {key.encode(): value for key, value in content.items() if value is not None}
    )


EDGE_CASE_FILES = {
    900: ("data_batch_900", make_batch_bytes(3, extra=[1.5, None]), "ok"),
    -5: ("test_batch", make_batch_bytes(2, seed=1), "ok"),
    901: ("data_batch_901", make_batch_bytes(0), "ok"),
    902: ("Data_batch_902", make_batch_bytes(1), "ignored"),
    903: ("data_batch_903", None, "unreadable"),
    904: ("data_batch_904", b"", "unreadable"),
    905: ("data_batch_905", make_batch_bytes(2)[:-20], "unreadable"),
    906: ("data_batch_906", legacy_pickle([1, 2]), "unreadable"),
    907: (
        "data_batch_907",
        make_batch_bytes(2, data=np.zeros((2, 1024), np.uint8)),
        "bad_data",
    ),
    908: (
        "data_batch_908",
        make_batch_bytes(2, data=np.zeros((2, 3072), np.int8)),
        "bad_data",
    ),
    909: ("test_batch_909", make_batch_bytes(2, labels=[1]), "bad_labels"),
    910: ("test_batch_910", make_batch_bytes(2, labels=[1, 10]), "bad_labels"),
}


def _make_car_rows() -> dict[str, list[tuple]]:
    """Build car rows with edge-case values and names, extreme IDs, and identical features for a third of all cars."""
    duplicate_feature_ids = range(5_000, 5_230)
    return {
        "car_names": [*enumerate(NAMES, start=1_000), (-(2**63), "lowest id")],
        "car_features": [
            *(
                (row_id, 4, "100", value, "2500", "15", 80, 2)
                for row_id, value in enumerate(CELLS, start=1_005)
            ),
            *(
                (row_id, 6, "200", "110", "3000", "16", 75, 1)
                for row_id in duplicate_feature_ids
            ),
            (2**63 - 1, None, None, None, None, None, None, None),
            (1_100, 4, "100", "90", "2500", "15", 80, -3),
        ],
        "car_targets": [
            *(
                (row_id, str(15 + row_id % 17))
                for row_id in [
                    *duplicate_feature_ids,
                    *range(1_005, 1_020),
                    2**63 - 1,
                    1_100,
                ]
            ),
            *enumerate(CELLS, start=2_000),
        ],
        "car_feed": [
            *(
                (line_id, 3_000 + line_id, NOON, line)
                for line_id, line in enumerate(LINES, start=500)
            ),
            *[(600, 7, NOON, RECORD + "same time, lower id")] * 60,
            (601, 7, NOON, "?,?,?,?,?,?,?,?,wins with nulls"),
            (602, 7, NOON - timedelta(days=30), RECORD + "late"),
            (603, 7, NOON + timedelta(days=90), "newest but cut"),
            (604, None, NOON, RECORD + "no id"),
            (605, None, NOON, None),
        ],
    }


def _make_image_rows() -> dict[str, list[tuple]]:
    return {
        "photos": [
            (-7, "data_batch_x", _make_image_pixels(1), 3),
            (10**15, "Test_batch", _make_image_pixels(2), 9),
            (1_000, "test_batch", [0] * 3072, 0),
            (1_001, "broken", None, None),
            (1_002, "broken", [], 1),
            (1_003, "broken", _make_image_pixels(3)[:-1], 1),
            (1_004, "broken", _make_image_pixels(4, last=256), 1),
            (1_005, "broken", _make_image_pixels(5, first=-1), None),
            (1_006, "broken", _make_image_pixels(6, last=None), 1),
            (1_007, "broken", [None] * 3072, 1),
            (1_008, "unlabelled", _make_image_pixels(7), None),
            (1_009, "unlabelled", _make_image_pixels(8), 10),
            *(
                (2_000 + i, "data_batch_1", _make_image_pixels(9), i % 2)
                for i in range(35)
            ),
        ],
        "batch_files": [
            *(
                (file_id, "odd", name, NOON, content)
                for file_id, (name, content, _) in EDGE_CASE_FILES.items()
            ),
            *(
                (
                    file_id,
                    "odd",
                    EDGE_CASE_FILES[file_id][0],
                    NOON,
                    EDGE_CASE_FILES[file_id][1],
                )
                for file_id in [900] * 9 + [903]
            ),
        ],
        "embeddings": [
            *((1_000 + i, [0.125] * 64, 0) for i in range(250)),
            *(
                (2_000 + i, [0.0] * 63 + [last], None)
                for i, last in enumerate([NAN, INF, -INF, None, 1e6])
            ),
            (2_010, None, 1),
            (2_011, [0.0] * 65, 1),
        ],
    }


def _make_log_rows() -> dict[str, list[tuple]]:
    def make_run_row(
        run_id: int, study: int, stage: str, use_bn: bool = True, epochs: int = 5
    ) -> tuple:
        return (
            run_id,
            study,
            stage,
            1,
            "small",
            "sgd",
            0.003,
            None,
            0.2,
            use_bn,
            epochs,
            NOON,
        )

    losses = [
        (1, 0, 1.0),
        (1, 1, None),
        (2, 0, NAN),
        (2, 1, 1.0),
        (3, 0, -INF),
        (4, 0, None),
    ]
    return {
        "search_runs": [
            *(make_run_row(run_id, 50, "coarse") for run_id in (101, 100)),
            make_run_row(102, 50, "Coarse"),
            make_run_row(103, 50, "ablation", use_bn=False),
            make_run_row(104, 51, "final", epochs=0),
            make_run_row(105, 51, "final"),
            make_run_row(106, 52, "ablation"),
        ],
        "step_losses": [
            *(
                (104, epoch, step, 64, loss, DST_GAP_HOUR + (epoch - 1) * HALF_HOUR)
                for epoch, step, loss in losses
            ),
            *[(999, 1, 0, 7, 0.5, NOON)] * 450,
        ],
        "val_guesses": [
            *((104, 1, 2_000 + i, 0 if i == 0 else None, NOON) for i in range(32)),
            *((104, 2, row_id, -1, NOON) for row_id in (1_002, 1_008, 1_009, 777_777)),
            (105, 1, 777_777, 3, NOON),
            *[(103, 1, -7, 3, NOON)] * 1_200,
        ],
    }


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    extra_rows = _make_car_rows() | _make_image_rows() | _make_log_rows()
    extra_rows |= {
        "batch_meta": [("readme.txt", b"not a pickle")],
        "net_weights": [],
        "linear_models": [],
    }
    for name, records in extra_rows.items():
        path = f"{source_dir}/{name}.parquet"
        table = pa.concat_tables([pq.read_table(path), table_like(path, records)])
        shuffled = table.take(np.random.default_rng(0).permutation(table.num_rows))
        write_part_files(shuffled, target_dir / f"{name}.parquet", pieces=3)
    return str(target_dir)
