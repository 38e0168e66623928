from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from glyphline.functions.records import (
    EXAMPLE_RECORD,
    TEXT_RECORD,
    RecordSchema,
    split_fields,
    undouble_quotes,
)
from glyphline.operators.scoring import scoring_status
from glyphline.queries import features
from glyphline.session import create_local_df
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.odd_tables import MESSAGES

SHORT_LINES = [
    "".join(characters)
    for length in range(7)
    for characters in product('7,"\n ', repeat=length)
]


def expected_example(line: str) -> tuple:
    fields = brute_force.parse_csv_fields(line)
    if not line or fields is None:
        return "bad_quoting" if line else "empty", None, None
    if len(fields) != 2:
        return "field_count", None, None
    if fields[0] and not brute_force.is_number(fields[0]):
        return "bad_label", None, None
    return "ok", float(fields[0]) if fields[0] else None, fields[1] or None


def test_decode_matches_reference_parser_on_all_short_lines(spark):
    decoded_df = EXAMPLE_RECORD.decode(
        create_local_df(spark, zip(SHORT_LINES), "payload string")
    ).withColumns(
        {
            "fields": F.transform(split_fields(F.col("payload")), undouble_quotes),
            "scorable": scoring_status(F.col("payload"), width=2) == "ok",
        }
    )
    for row in decoded_df.collect():
        assert (row.verdict, row.label, row.img) == expected_example(row.payload), row
        assert brute_force.parse_csv_fields(row.payload) in (None, row.fields), row
        assert row.scorable == (brute_force.pixels(row.img, width=2) is not None), row


@pytest.mark.parametrize(
    "record",
    [
        TEXT_RECORD,
        RecordSchema({"other": "string", "id": "bigint", "message": "string"}),
    ],
)
def test_encode_decode_round_trip_preserves_text(spark, record):
    texts = MESSAGES + SHORT_LINES[:800]
    rows = list(
        zip(reversed(texts), [None, -(2**63), 2**63 - 1, 0] * len(texts), texts)
    )
    input_df = create_local_df(spark, rows, "other string, id bigint, message string")
    decoded_df = record.decode(
        input_df.select(record.encode().alias("payload")), strict=True
    )
    assert (
        decoded_df.select(*record.types).collect()
        == input_df.select(*record.types).collect()
    )


def test_distinct_events_encode_to_distinct_valid_csv_payloads(spark, odd_dir):
    rows = features.encode_csv_events(spark, odd_dir).collect()
    events = [
        (row["event_id"], row["scope_name"], row["message"])
        for row in brute_force.read_rows(odd_dir, "text_events")
    ]
    assert_same_rows([row[:3] for row in rows], events)
    assert len({row.payload for row in rows}) == len(set(events))
    for row in rows:
        assert brute_force.parse_csv_fields(row.payload) == [
            str(row.event_id),
            row.scope_name,
            row.message or "",
        ]


def test_strict_decoding_fails_even_if_no_field_is_used(spark):
    events = create_local_df(spark, [("7,1 2",), ("label,img",)], "payload string")
    with pytest.raises(SparkRuntimeException, match="bad_label label,img"):
        EXAMPLE_RECORD.decode(events, strict=True).count()
