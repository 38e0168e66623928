"""Generate a small dataset of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphline.sources.catalog import SCHEMAS

# Repeat the first scope to simulate key skew: it gets a third of the rows.
SCOPES = ["hot"] * 4 + [
    "Hot",
    " hot",
    "main",
    "",
    "a/b",
    "caf\u00e9",
    "cafe\u0301",
    "no-model",
]
LABELS = [-1, 0, 3, 7]
VALID_TOKENS = [
    "+5",
    ".5",
    "5.",
    "-1",
    "2.55e+02",
    "1E-400",
    "0007",
    "-0",
    "254.5",
    "0e999",
    "1" + "0" * 45 + "e-44",
]
INVALID_TOKENS = [
    "",
    "nan",
    "NaN",
    "Infinity",
    "1d",
    "1f",
    "1_0",
    "0x10",
    "1e",
    ".",
    "+",
    "3.5e38",
    "9" * 39,
    "1\n",
]
INVALID_TOKENS += ["\N{ARABIC-INDIC DIGIT THREE}"]
MESSAGES = [
    None,
    "",
    " ",
    "null",
    "\\N",
    '"',
    '""',
    ",",
    'a,"b"',
    "back\\slash\\",
    "#hash",
    "ping",
    "Ping",
]
MESSAGES += [
    "two\nlines",
    "crlf\r\nend",
    "cr\r",
    "\n",
    "tab\t",
    "  outer  ",
    '"x,' * 30_000,
]
MESSAGES += [
    "\x00",
    "\N{BOM}mark",
    "\N{LINE SEPARATOR}\N{NEXT LINE}",
    "\N{LOWER LEFT BALLPOINT PEN}",
]
DOCUMENTS = [
    *MESSAGES,
    "\N{BOM}",
    "\N{BOM}\n",
    "a\n\n",
    "a\r\n",
    "\r\r\n\n",
    "a\n\rb",
    "same\nsame",
]
# This time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def archive(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    return buffer.getvalue()


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every catalog table as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    tables = {
        "example_events": _generate_events(rng, _generate_payloads(rng)),
        "text_events": _generate_events(rng, MESSAGES * 3),
        "train_examples": _generate_examples(rng),
        "validation_examples": _generate_examples(rng),
        "wide_lines": _generate_line_rows(rng, _generate_wide_files(rng)),
        "packed_lines": _generate_line_rows(rng, _generate_packed_files(rng)),
        "array_archives": _generate_archives(),
        "report_lines": _generate_line_rows(
            rng, {name: _generate_report_lines(rng) for name in ("hot", "Hot", "main")}
        ),
        "embeddings": _generate_embeddings(rng),
        "documents": list(enumerate(DOCUMENTS)),
        **_generate_registry_tables(rng),
    }
    event_ids = [None, *(event[0] for event in tables["text_events"])]
    tables["reader_commits"] = [
        (
            commit_id,
            rng.choice([*SCOPES, "idle"]),
            rng.choice(["group1", "group2", "Group1"]),
            rng.choice(event_ids),
            _generate_timestamp(rng),
        )
        for commit_id in rng.sample(range(-50, 50), 40)
    ] + [(50, "hot", "group1", None, _generate_timestamp(rng))]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_timestamp(rng: random.Random) -> datetime:
    return DST_GAP_TIMESTAMP + timedelta(
        hours=rng.choice([0, 0, 1, -1, 21.5, rng.randrange(-100, 100)])
    )


def _generate_pixel_tokens(rng: random.Random, label: int) -> list[str]:
    """Return pixel tokens with noise in the first 16 pixels, brighter at the positions assigned to the label."""
    label_index = LABELS.index(label)
    noise = [
        str(rng.randrange(256 if pixel % 4 == label_index else 150))
        for pixel in range(16)
    ]
    return noise + ["0"] * 179 + ["9"]


def _generate_labeled_images(rng: random.Random) -> list[tuple[int, str | None]]:
    labels = [rng.choice([0, *LABELS]) for _ in range(120)]
    imgs = [(label, " ".join(_generate_pixel_tokens(rng, label))) for label in labels]
    truncated_img = " ".join(_generate_pixel_tokens(rng, 3)[:-1])
    valid_img = imgs[0][1]
    imgs += [(3, f"{truncated_img} {token}") for token in VALID_TOKENS + INVALID_TOKENS]
    invalid_imgs = [
        None,
        "",
        " ",
        truncated_img,
        f"{valid_img} 1",
        f" {valid_img}",
        f"[{valid_img}]",
        valid_img.replace(" ", "\t", 1),
        "1 " * 35_000 + "1",
    ]
    return imgs + [(7, img) for img in [*invalid_imgs, valid_img, " ".join("0" * 196)]]


def _generate_examples(rng: random.Random) -> list[tuple]:
    imgs = _generate_labeled_images(rng)
    imgs += [
        (None, imgs[1][1]),
        (None, None),
        (11, imgs[2][1]),
        (12, "only ever invalid"),
    ]
    ids = [
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *rng.sample(range(-1000, 1000), len(imgs) - 3),
    ]
    return [
        (
            row_id,
            rng.choice(SCOPES),
            _generate_timestamp(rng) if row_id % 9 else None,
            *pair,
        )
        for row_id, pair in zip(ids, imgs)
    ]


def _generate_payloads(rng: random.Random) -> list[str | None]:
    imgs = _generate_labeled_images(rng)
    templates = ["{},{}", "{}.0,{}", '{},"{}"', '"{}","{}"', "{}e0,{}"]
    payloads = [rng.choice(templates).format(label, img or "") for label, img in imgs]
    img = imgs[0][1]
    payloads += [
        f"{label},{img}"
        for label in [
            "",
            '""',
            "2.5",
            "-0.0",
            "11",
            "seven",
            " 7",
            "1e39",
            "7f",
            "NaN",
            '"7"""',
        ]
    ]
    payloads += [
        f'7,"{img}',
        f'7,{img}"',
        f'7,"{img}"x',
        f"7,{img},",
        f"7,{img}\n",
        f'7,""{img}""',
        f'"7,{img}"',
        f"7;{img}",
    ]
    return [
        *payloads,
        None,
        "",
        ",",
        "7",
        '7,"',
        '7,""',
        '7,""""',
        '7,"a,b\n""c"""',
        "label,img",
        '"a,b",c',
        '7,"a","b"',
    ]


def _generate_events(rng: random.Random, payloads: list[str | None]) -> list[tuple]:
    ids = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(10**15, 10**15 + 900), len(payloads) - 2),
    ]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=3),
        timedelta(seconds=-2.5),
    ]
    events = []
    for event_id, payload in zip(ids, payloads):
        stored_at = _generate_timestamp(rng)
        sent_at = stored_at - rng.choice(delays) if event_id % 7 else None
        events.append(
            (
                event_id,
                "hot" if event_id < 0 else rng.choice(SCOPES),
                sent_at,
                stored_at,
                payload,
            )
        )
    return events + rng.sample(events, 15) + events[3:4] * 40


def _generate_line_rows(rng: random.Random, files: dict[str, list[str]]) -> list[tuple]:
    ids = iter(rng.sample(range(-5000, 5000), sum(map(len, files.values()))))
    return [
        (line_id, name, line)
        for name, lines in files.items()
        for line_id, line in zip(sorted(next(ids) for _ in lines), lines)
    ]


def _generate_wide_files(rng: random.Random) -> dict[str, list[str]]:
    remaining_pixels = ",".join(_generate_pixel_tokens(rng, 3)[1:])
    cells = [
        *VALID_TOKENS,
        *(token for token in INVALID_TOKENS if "\n" not in token),
        "NA",
        "NULL",
        "null",
        '"NA"',
        '""',
        '"255"',
        '"2"5"',
        '"1,2"',
        " 1",
        "NANA",
    ]
    return {
        "wide/a.csv": [
            f"{label},{','.join(_generate_pixel_tokens(rng, label))}"
            for label in LABELS * 3
        ],
        "wide/A.csv": [f"3,{cell},{remaining_pixels}" for cell in cells],
        "_odd name*.csv": [
            "",
            ",",
            "7",
            "NaN,1",
            "7.0,,2",
            "7.0,,2",
            "label,p0",
            f"1,2,3,{remaining_pixels}",
            f"-0,2,{remaining_pixels}",
            "," * 197,
        ],
    }


def _generate_packed_files(rng: random.Random) -> dict[str, list[str]]:
    lines = [
        payload
        for payload in _generate_payloads(rng)
        if payload is not None and "\n" not in payload
    ]
    img = " ".join(_generate_pixel_tokens(rng, 0))
    return {
        "plain.csv": ["label,img", *lines],
        "headerless.csv": lines[:5] + ["label,img"] + lines[:2],
        "swapped.csv": [
            "img,label",
            f"{img},0",
            f'"{img}",',
            f"0,{img}",
            "img,label",
            '"say ""x""",1',
        ],
        "indexed.csv": [",label,img", f"0,3,{img}", f'"a,b",3.5,{img}', f"3,{img}"],
        "quoted.csv": ['"label","img"', f"7,{img}"],
        "capitals.csv": ["Label,Img", f"7,{img}"],
        "spaced.csv": ["label, img", f"7,{img}"],
        "twice.csv": ["label,img,img", f"7,{img},{img}"],
        "broken.csv": ['label,img,"', f"7,{img},"],
        "blank first.csv": ["", "label,img", f"7,{img}"],
        "only header.csv": ["label,img"],
    }


def _generate_archives() -> list[tuple]:
    images = np.arange(3 * 196).reshape(3, 14, 14) % 251
    labels = np.array([3, 0, 7])
    non_finite_images = images.astype("f4")
    non_finite_images[0, 0, 0], non_finite_images[1, 0, 0] = np.nan, np.inf
    intact_archive = archive(
        x_train=images.astype("u1"),
        y_train=labels,
        x_test=images[:1],
        y_test=labels,
        dpi=labels,
    )
    contents = [
        *(intact_archive, intact_archive, intact_archive[:-30], b"", None),
        archive(
            x_extra=np.asfortranarray(images.astype(">i2")),
            y_extra=labels.astype(">f8"),
        ),
        archive(
            x_train=non_finite_images,
            y_train=np.array([1.5, 0, np.nan]),
            x_small=images[:, :2, :3],
            y_small=labels,
        ),
        archive(
            x_alone=images,
            X_upper=images,
            y_upper=labels,
            x_none=images[:0],
            y_none=labels[:0],
        ),
        archive(
            x_short=images,
            y_short=labels[:2],
            x_deep=images,
            y_deep=labels[:, None],
            x_flat=labels,
            y_flat=labels,
        ),
        archive(
            x_text=images,
            y_text=np.array(["a", "b", "c"]),
            x_objects=images.astype(object),
            y_objects=labels,
        ),
    ]
    return [
        (index - 2, f"uploads/{index}.npz", content)
        for index, content in enumerate(contents)
    ]


def _generate_report_lines(rng: random.Random) -> list[str]:
    scores = [
        "0.75",
        "0.25",
        "0.125",
        "0.8",
        "0.3",
        "nan",
        "1e-1",
        "NaN",
        "1e99",
        "0.5 ",
        "",
    ]
    versions = ["1", "2", "007", "9" * 18, "1", "2", "9" * 19, "-1"]
    roles = [
        role
        for _ in range(40)
        for role in rng.choice([("deployed", "generated")] * 4 + [("deployed",), ("",)])
    ]
    return [
        role
        and f"{role} model version: {rng.choice(versions)} scores: {rng.choice(scores)}"
        for role in roles
    ]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    rows = [
        ([rng.gauss(0.1 * (dim % 3 == label % 3), 0.2) for dim in range(64)], label)
        for label in [-3, 1, 8] * 20
    ]
    valid_vector = rows[0][0]
    edge_case_vectors = [
        None,
        [],
        [None],
        valid_vector[1:],
        *([value, *valid_vector[1:]] for value in (None, np.nan, np.inf)),
        [1e-45, -0.0, 3.4e38],
    ]
    return [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [
                *rows,
                rows[0],
                (valid_vector, None),
                *((vector, 1) for vector in edge_case_vectors),
            ]
        )
    ]


def _generate_registry_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate the model registry tables.

    The shared model has version 4 deployed and version 2 as its candidate. Other models get random stage transitions.
    """
    versions = [("main", version) for version in (1, 2, 4)] + [
        ("hot", version) for version in range(1, 40, 2)
    ]
    versions += [
        (name, version)
        for name in SCOPES[4:-1]
        if name != "main"
        for version in (2, 3, 5, 8)
    ]
    weights = []
    for name, version in versions:
        classes = (
            LABELS
            if name == "main"
            else rng.sample([*LABELS, 11], rng.choice([0, 1, 2, 4, 4, 5, 5]))
        )
        scale = rng.choice([0, 1, 1, 1, -1]) if name != "main" else 1
        for label in classes:
            label_index = LABELS.index(label) if label in LABELS else None
            coefficients = [
                scale * (rng.randrange(-2, 3) + 4 * (pixel % 4 == label_index)) / 1024
                for pixel in range(16)
            ]
            weights.append(
                (
                    name,
                    version,
                    label,
                    scale * rng.choice([0.0, 0.25]),
                    coefficients + [-0.0] * 180,
                )
            )

    stages = (
        ["GENERATED"] * 3 + ["DEPLOYED"] * 3 + ["VALIDATED", "DEPRECATED", "deployed"]
    )
    entries = [(*rng.choice(versions[3:-3]), rng.choice(stages)) for _ in range(150)]
    entries += [
        ("main", 1, "DEPLOYED"),
        ("main", 3, "DEPLOYED"),
        ("main", 2, "GENERATED"),
        ("main", 4, "DEPLOYED"),
    ]
    entries += [("unsaved", 1, "GENERATED")]
    ids = sorted(rng.sample(range(2**62, 2**62 + 100_000), len(entries)))
    return {
        "model_versions": [
            (
                *version_key,
                f"models/{index}",
                rng.choice([0.01, 0.02]),
                _generate_timestamp(rng),
            )
            for index, version_key in enumerate(versions)
        ],
        "model_weights": weights,
        "stage_log": [
            (log_id, *entry, _generate_timestamp(rng))
            for log_id, entry in zip(ids, entries)
        ],
    }
