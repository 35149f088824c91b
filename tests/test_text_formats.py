"""Test the JSON and CSV expressions against Python's parsers using synthetic and fuzzed input."""

import csv
import io
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, transform

from slidetally import InvalidSheet, validate_samplesheet
from slidetally.functions import imaging
from slidetally.functions.csv_text import csv_fields, split_csv_lines
from slidetally.operators import manifest
from slidetally.operators.manifest_audits import profile_keys
from slidetally.operators.sheets import (
    validate_sheets,
    extract_sheet_ids,
    extract_sheet_rows,
)
from slidetally.sources.files import create_local_df
from slidetally.sources.sheets import read_numbered_sheets
from tests.support import rows

OBJECTS = [
    '{"synid": "syn1", "thumbnail": null, "n": [1, -2.5e3, {"minerva": true}]}',
    '{"minerva":"a\\/\\u00e9\\"","synid":"12","thumbnail":{"k":1,"k":2}}',
    '{"synid":12,"thumbnail":"false","minerva":false}',
    "{}",
]
JSON_FUZZ_TOKENS = [*"{}[],:\"'\\ \n\t0-.e", "null", "NaN", "Infinity"]
JSON_FUZZ_TOKENS += ["/**/", "\x00", "\xa0", '"":{}', "{}"]


def mutate_texts(texts: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    variants = set(texts)
    while len(variants) < count:
        text = rng.choice(texts)
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.choice(
                [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
            )
            token = rng.choice(["", *JSON_FUZZ_TOKENS])
            end = start + rng.choice([0, 0, 1])
            text = text[:start] + token + text[end:]
        variants.add(text)
    return sorted(variants)


def parse_strict_json(text: str):
    """Return the parsed JSON value, or the ``ValueError`` class if the text is malformed."""
    try:
        return json.loads(text, parse_constant=lambda name: int(name))
    except ValueError:
        return ValueError


def create_text_df(spark, texts: list[str], column: str):
    return create_local_df(
        spark, list(enumerate(texts)), f"n int, {column} string"
    ).repartition(4)


def test_record_parsing_matches_strict_json(spark):
    texts = mutate_texts(OBJECTS, 6000)
    parsed_df = manifest.parse_records(create_text_df(spark, texts, "record"))
    uri_cols = [manifest.get_asset_uri(asset) for asset in manifest.ASSETS]
    for n, *actual in rows(
        parsed_df.select("n", "synid", *uri_cols, "has_thumbnail", "has_minerva")
    ):
        value = parse_strict_json(texts[n])
        fields = value if isinstance(value, dict) else {}
        values = [fields.get(key) for key in ("synid", *manifest.ASSETS)]
        expected = [value if isinstance(value, str) else None for value in values]
        assert actual == [*expected, "thumbnail" in fields, "minerva" in fields], texts[
            n
        ]


def test_document_validation_matches_strict_json(spark):
    seeds = [f"[{','.join(OBJECTS)}]", "[]", "[{},{}]", '["{}"]', '[""]', "[[]]"]
    seeds += ['["\\u007B}"]', '[{"a": "{"}]', "{}", '"[]"', "null", "7"]
    texts = mutate_texts(seeds, 6000)
    validated_df = manifest.validate_documents(create_text_df(spark, texts, "body"))
    for n, status, elements in rows(validated_df.select("n", "status", "elements")):
        value = parse_strict_json(texts[n])
        if value is ValueError:
            assert status == "bad_json", texts[n]
        elif not isinstance(value, list):
            assert status == "not_array", texts[n]
        elif not all(isinstance(element, dict) for element in value):
            assert status == "bad_element", texts[n]
        else:
            assert (status, [json.loads(element) for element in elements]) == (
                "accepted",
                value,
            )


def test_preserves_raw_elements_and_rejects_trailing_content(spark):
    raw_elements = [
        '{"synid":1e999}',
        '{ "n": 0.12345678901234567890123 }',
        '{"k":' * 1100 + "1" + "}" * 1100,
    ]
    texts = [
        f"[{','.join(raw_elements)}]",
        '[{"synid":"a"}],["end-of-json-5c1e"]] junk',
    ]
    validated_df = manifest.validate_documents(
        create_text_df(spark, texts, "body")
    ).orderBy("n")
    assert rows(validated_df.select("status", "elements")) == [
        ("accepted", raw_elements),
        ("bad_json", None),
    ]


def test_duplicate_json_key_is_counted_once(spark):
    text = '{"synid": "a", "minerva": "x", "minerva": "y", "k": {"z": 1, "z": 2}}'
    records_df = create_local_df(spark, [(1, text)], "record_pos long, record string")
    assert rows(manifest.asset_presence(records_df)) == [("a", 1, False, True)]
    profile_df = profile_keys(records_df).select("key_name", "json_type", "records")
    expected = [("k", "object", 1), ("minerva", "string", 1), ("synid", "string", 1)]
    assert sorted(rows(profile_df)) == expected


def test_csv_parsing_matches_csv_module(spark):
    rng = random.Random(2)
    tokens = ["a", "é", " ", "\\", ",", ",", '"', '"', '""', "\n", "\r\n", "\u2028"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(8000)]
    parsed_col = transform(split_csv_lines(col("text")), csv_fields)
    for n, actual in rows(create_text_df(spark, texts, "text").select("n", parsed_col)):
        *lines, last = csv.reader(io.StringIO(f"{texts[n]}\nend", newline=""))
        quotes_closed = last == ["end"]
        expected = [line for line in lines if line] if quotes_closed else []
        assert actual == (expected or None), texts[n]


EXPECTED_SHEET_PARSE_RESULTS = {
    None: ("not_found", None, None),
    "": ("unparsable", None, None),
    "\ufeff\r\n\n": ("unparsable", None, None),
    "id,image\na,x\nb,y,z": ("unparsable", None, None),
    "id,image\na,x,": ("unparsable", None, None),
    'id,image\na,"x""': ("unparsable", None, None),
    "path\na,b": ("unparsable", None, None),
    "id,path\na,x": ("missing_columns", "image", None),
    " id,image\na,x": ("missing_columns", "id", None),
    "ID,Image\na,x": ("missing_columns", "id,image", None),
    "path": ("missing_columns", "id,image", None),
    "id,image\n\n": ("empty", None, None),
    "id,image\na,x\nb": ("valid", None, 2),
    "id,image\na\rb,x": ("valid", None, 1),
    '\ufeff\n"image",extra,id\r\nx,1,a\r\n\r\n,2,a\n""': ("valid", None, 3),
}


def test_sheet_checks_apply_in_order(spark):
    sheets_df = create_text_df(spark, list(EXPECTED_SHEET_PARSE_RESULTS), "content")
    validated_df = validate_sheets(sheets_df).select(
        "content", "status", "missing", "row_count"
    )
    assert {
        content: tuple(result) for content, *result in rows(validated_df)
    } == EXPECTED_SHEET_PARSE_RESULTS


@pytest.mark.parametrize(
    "content", [text for text in EXPECTED_SHEET_PARSE_RESULTS if text is not None]
)
def test_sheet_file_validation_matches_dataframe_validation(spark, tmp_path, content):
    status, missing, row_count = EXPECTED_SHEET_PARSE_RESULTS[content]
    (path := tmp_path / "sheet.csv").write_bytes(content.encode())
    if status == "valid":
        assert validate_samplesheet(spark, path).row_count == row_count
    else:
        with pytest.raises(
            InvalidSheet, match=f"{status} .{missing}.$" if missing else f"{status}$"
        ):
            validate_samplesheet(spark, path)


def test_large_sheets_and_documents_are_not_truncated(spark):
    count = 200_000
    long_field = '"' + 'a""\n,' * 200_000 + '"'
    content = f"id,image\nfirst,{long_field}\n" + "".join(
        f"s{n},x\n" for n in range(1, count)
    )
    sheets_df = create_text_df(spark, [content], "content")
    max_length = F.max(length("image"))
    assert rows(extract_sheet_rows(sheets_df).agg(F.max("row_no"), max_length)) == [
        (count, 800_000)
    ]
    assert rows(extract_sheet_ids(sheets_df).select(size("ids"))) == [(count,)]

    body = json.dumps([{"synid": f"s{n}", "minerva": None} for n in range(count)])
    summary_df = manifest.summarize_documents(
        create_text_df(spark, [body, body[:-1], "[]"], "body"), "n"
    )
    assert sorted(rows(summary_df)) == [
        (0, "accepted", count, 0, count),
        (1, "bad_json", None, None, None),
        (2, "accepted", 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (imaging.is_he, {"H&E": True, "h&e": False, "H&E ": False}),
        (
            imaging.needs_conversion,
            {
                "a.ome.tif": False,
                "a.ome.tiff": False,
                "a.ome.tifff": True,
                "a.OME.TIF": True,
            }
            | {
                "a.ome.tif\n": True,
                "a.ome.tif.gz": True,
                "aXomeXtif": True,
                None: True,
            },
        ),
        (
            imaging.cloud_provider,
            {"s3://a": "s3", " s3://a": "s3", "logs://a": "gs", "gs://a/s3://b": "gs"}
            | {"s3a://a": None, "S3://a": None, "": None, None: None},
        ),
        (
            imaging.file_suffix,
            {"a.b.SVS ": "svs ", "a.b/c": "", "a.": "", "a": "", None: ""},
        ),
        (
            imaging.folded_spelling,
            {"H & E": "he", "Center\xa0Érable_2": "centerérable2", "²": ""},
        ),
        (
            imaging.cleaned_id,
            {" SYN1.2.3 ": "syn1.2", "syn1.2\n": "syn1.2\n", "\ts1.": "\ts1."},
        ),
    ],
)
def test_column_functions(spark, function, cases):
    text_df = create_text_df(spark, list(cases), "text")
    assert dict(rows(text_df.select("text", function(col("text"))))) == cases
