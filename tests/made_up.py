"""Synthetic input tables for tests. Malformed values are intentional."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from slidetally.sources.tables import SCHEMAS

IMAGE_COMPONENT = "ImagingLevel2"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def add_file(folder, table_name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table. Omitted trailing columns are written as null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / "_unfinished")
    (path / "_unfinished").rename(path / f"{uuid4().hex}.parquet")


def write_tables(folder, **tables: list[tuple]) -> str:
    """Write all input tables. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def make_submission(
    submission_id: int, run_id: str, submitted_at: datetime, content: str | None
) -> tuple:
    settings = ("main", "next", "next")[submission_id % 3], ("spot", "reserved")[
        submission_id % 5 == 4
    ]
    return (
        submission_id,
        run_id,
        submitted_at,
        "desk/sheet.csv",
        "s3://out",
        *settings,
        content,
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables so ties, duplicates, nulls and boundary values co-occur."""
    rng = random.Random(seed)
    choice = rng.choice
    ids = [f"syn{n}" for n in range(1, 120)]
    ids += ["", " syn3", "SYN4", "syn5.2", "17", 'q"é,\n😀', "\uffee"]
    paths = [
        f"{choice(['s3', 'gs'])}://b{n % 3}/{n}{choice(['.ome.tif', '.svs'])}"
        for n in range(260)
    ]
    paths += [
        None,
        "",
        "pending",
        "s3a://x/y",
        "logs://x",
        " s3://x",
        "gs://y/s3://x",
        "s3://",
    ] * 2
    paths += ['s3://b/a,"b"\r\nc\\', "gs://b/line\rbreak "] * 3
    filenames = [None, "", "a.ome.tif", "a.ome.tiff", "a.ome.tif\n", "a.OME.TIF"]
    filenames += ["d.x/a", "a.", "b.SVS"]
    assay_types = ["H&E", "CODEX", "CyCIF"] * 3 + [
        None,
        "",
        "*",
        "h&e",
        "H & E",
        "MERFISH",
        "MER-FISH",
    ]
    centers = ["Alder", "Fir, North", "Érable"] * 3
    centers += [None, "", "érable ", "Pilot Center", "pilot_center"]
    # Dates near a DST transition and the cutoffs, with offsets that hit every boundary.
    base_dates = [
        parse_utc(day)
        for day in ("2025-03-08T23:00", "2025-07-01", "2025-09-17", "2025-10-01")
    ]
    offsets = [timedelta(hours=hours) for hours in (-720, -168, -24, -2, -1, 0, 0, 0)]

    def random_timestamp() -> datetime:
        return (
            choice(base_dates)
            + choice(offsets)
            + timedelta(microseconds=choice([0, 0, 0, 0, -1, 1]))
        )

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def random_skewed_id() -> str:
        return choice(ids[:4]) if rng.random() < 0.4 else choice(ids)

    def make_asset_record() -> str:
        synid = choice(
            [random_skewed_id()] * 12
            + [None, 17, f" {choice(ids).upper()}.12 ", ["syn1"]]
        )
        fields = [("synid", synid)] if rng.random() < 0.97 else []
        for asset in ("thumbnail", "minerva"):
            if rng.random() < 0.45:
                values = [
                    "s3://a/1",
                    "s3://a/1",
                    "s3://a/é",
                    "true",
                    "{",
                    "",
                    None,
                    5,
                    {"k": "v"},
                ]
                fields.append((asset, choice(values)))
        extra_fields = [
            ("Thumbnail", "x"),
            ("review", {"minerva": "m", "synid": "syn9"}),
            ("", []),
        ]
        extra_fields.append(("width", choice([512, "512", -0.5, False])))
        fields += rng.sample(extra_fields, choice([0, 0, 1, 2]))
        rng.shuffle(fields)
        text = json.dumps(
            dict(fields), indent=choice([None, 2]), ensure_ascii=choice([True, False])
        )
        escaped = text.replace("/", "\\/").replace("nid", "ni\\u0064")
        return choice([text, text, f" {text}\r\n", escaped])

    def make_manifest_json() -> str | None:
        body = f"[{','.join(make_asset_record() for _ in range(choice([0, 1, 3, 6])))}]"
        malformed = [None, "", body[:-1], body + body, f"{body}]"]
        malformed += ["{}", "null", "[null]", '["{}"]', "[[]]"]
        return (
            choice([body, f"\n {body}\t"]) if rng.random() < 0.7 else choice(malformed)
        )

    def make_sheet_csv() -> str | None:
        header = choice(
            [["id", "image"], ["center", "image", "type", "id"], ["image", "id", "id"]]
        )
        buffer = io.StringIO()
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=choice(["\n", "\r\n", "\n\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(choice([0, 1, 4, 9, 9])):
            file_id, _, path, *_ = choice(imaging)
            row = {
                "id": choice([file_id, random_skewed_id()]),
                "image": path,
                "type": choice(assay_types),
            }
            writer.writerow(
                [row.get(column) for column in header][: choice([1, 9, 9, 9, 9])]
            )
        valid_csv = buffer.getvalue()
        malformed = [
            None,
            "",
            valid_csv.upper(),
            f'{valid_csv}a,"b',
            f"{valid_csv}a,b,c,d,e",
        ]
        malformed += [f" {valid_csv}", "id,image\n,"]
        return choice(
            [valid_csv, f"\ufeff{valid_csv}", valid_csv.rstrip()]
            if rng.random() < 0.75
            else malformed
        )

    entities = [
        (
            maybe_null(choice(ids)),
            choice([IMAGE_COMPONENT] * 8 + [None, "Other"]),
            maybe_null(choice("ABC")),
            maybe_null(random_timestamp()),
        )
        for _ in range(260)
    ]
    imaging = [
        (
            maybe_null(choice(ids)),
            choice(filenames),
            choice(paths),
            choice(assay_types),
            choice(centers),
        )
        + (maybe_null(choice([0, -1, 5, 2**40])), maybe_null(random_timestamp()))
        for _ in range(240)
    ]
    invalid_records = ["", "null", "[]", '"x"', "{'synid': 'syn7'}"]
    invalid_records += ['{"synid": "syn7", "minerva": "a\nb"}']
    invalid_records += [
        '{"synid": "syn7", "minerva": 1} x',
        '[{"synid": "syn7", "minerva": "m"}]',
        "{}",
    ]
    asset_records = [
        (text, maybe_null(choice(["aA", "Aa", "b"])), maybe_null(random_timestamp()))
        for text in [make_asset_record() for _ in range(380)] + invalid_records
    ]
    asset_records += rng.sample(asset_records, 40)
    positions = rng.sample(range(-(10**12), 10**12), len(asset_records))
    imaging += rng.sample(imaging, 30)
    return {
        "entities": entities + [("", IMAGE_COMPONENT, "A", base_dates[0])],
        "imaging_level2": imaging + [("", None, "s3://b", "H&E", "Alder")],
        "asset_records": [
            (position, *record) for position, record in zip(positions, asset_records)
        ],
        "manifest_files": [
            (
                n,
                f"s3://m/{n % 50}",
                maybe_null(random_timestamp()),
                make_manifest_json(),
            )
            for n in range(90)
        ],
        "sheet_submissions": [
            make_submission(
                n, choice(["aA", "Aa", "b", "c"]), random_timestamp(), make_sheet_csv()
            )
            for n in range(120)
        ],
    }
