import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from glyphline.functions.images import is_valid_img
from glyphline.functions.matrices import feature_matrix
from glyphline.operators.features import parse_imgs, select_label_and_img
from glyphline.queries import features
from glyphline.session import create_local_df
from tests import brute_force
from tests.odd_tables import INVALID_TOKENS, VALID_TOKENS

TOKENS = [
    *(
        "".join(characters)
        for length in range(5)
        for characters in product("09.e+- ", repeat=length)
    ),
    *map(str, range(1100)),
    *VALID_TOKENS,
    *INVALID_TOKENS,
    *("3.4028235e38", "-3.4028236e38", "1e38", "1e39"),
]
IMGS = [
    None,
    *TOKENS,
    *(f"12 {token}" for token in TOKENS),
    *(f"{token} 7" for token in TOKENS),
]


def test_spark_accepts_exactly_the_valid_imgs(spark):
    parsed_df = parse_imgs(create_local_df(spark, zip(IMGS), "img string"), width=2)
    for row in parsed_df.withColumn(
        "valid", is_valid_img(F.col("img"), width=2)
    ).collect():
        expected = brute_force.pixels(row.img, width=2)
        assert row.valid == (row.verdict == "ok") == (expected is not None), row
        assert not row.valid or row.pixels == expected, row


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "rows", [slice(None), slice(4000, 7000), slice(0, 1), slice(0, 0)]
)
def test_feature_matrix_accepts_exactly_the_valid_imgs(text_type, rows):
    matrix, valid_mask = feature_matrix(pa.array(IMGS, text_type)[rows], width=2)
    expected = [brute_force.pixels(img, width=2) for img in IMGS[rows]]
    assert valid_mask.tolist() == [pixels is not None for pixels in expected]
    assert matrix.tolist() == [pixels for pixels in expected if pixels]


def test_feature_matrix_drops_incomplete_and_non_finite_vectors():
    vectors = pa.array(
        [[1, 2], None, [1], [1, None], [np.nan, 1], [1, -np.inf], [3, 4]],
        pa.list_(pa.float32()),
    )
    assert feature_matrix(vectors, width=2)[0].tolist() == [[1, 2], [3, 4]]


def test_strict_parsing_fails_only_on_a_bad_token(spark):
    def parse(*imgs):
        return [
            row.pixels
            for row in parse_imgs(
                create_local_df(spark, zip(imgs), "img string"), strict=True
            ).collect()
        ]

    assert parse("1 2.5 1e-3", "", None) == [[1.0, 2.5, 0.001], None, None]
    with pytest.raises(SparkRuntimeException, match="bad_token"):
        parse("1  2")


def test_pack_features_skips_missing_values_and_preserves_precision(spark, odd_dir):
    vectors = {
        row["vec_id"]: row["embedding"] or []
        for row in brute_force.read_rows(odd_dir, "embeddings")
    }
    rows = features.pack_features(spark, odd_dir).collect()
    assert len(rows) == len(vectors)
    for row in rows:
        expected = [
            value
            for value in vectors[row.vec_id]
            if value is not None and not math.isnan(value)
        ]
        assert (
            row.features
            == expected
            == [float(np.float32(token)) for token in row.img.split(" ") if row.img]
        )


def test_selects_label_and_img_by_position(spark):
    selected_df = select_label_and_img(
        create_local_df(spark, [("1 2", "x", 7)], "a string, b string, c int"),
        label=2,
        img=0,
    )
    assert selected_df.first().asDict() == {"label": 7, "img": "1 2"}
