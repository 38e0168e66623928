"""Column expressions for packed images: pixel values delimited by single spaces in the ``img`` string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.numbers import is_number_list


def pack_values(values: Column) -> Column:
    """Join an array's elements with spaces. Nulls and NaNs are skipped, so later values shift left."""
    return F.concat_ws(" ", F.array_remove(values.cast("array<string>"), "NaN"))


def unpack_values(img: Column, element_type: str = "double") -> Column:
    """Parse the output of ``pack_values`` into an array. A null or empty string yields an empty array."""
    return (
        F.when(img != "", F.split(img, " "))
        .otherwise(F.array())
        .cast(f"array<{element_type}>")
    )


def is_valid_img(img: Column, width: int = IMAGE_WIDTH) -> Column:
    """Check whether the string consists of exactly ``width`` numbers. Never returns null."""
    return img.isNotNull() & is_number_list(img, width)


def token_count(img: Column) -> Column:
    """Count space-delimited tokens, including empty ones. Return 0 for a null or empty string."""
    n_spaces = F.octet_length(img) - F.octet_length(F.replace(img, F.lit(" ")))
    return F.when(img != "", n_spaces + 1).otherwise(0)


def img_validation_status(
    img: Column, width: int = IMAGE_WIDTH, missing: str = "missing"
) -> Column:
    """Return ``ok`` for a valid image, or the failure reason: ``missing``, ``bad_token`` or ``wrong_width``."""
    return (
        F.when(is_number_list(img, width), "ok")
        .when(img.isNull() | (img == ""), missing)
        .when(is_number_list(img), "wrong_width")
        .otherwise("bad_token")
    )


def parse_pixels(img: Column, strict: bool = False) -> Column:
    """Parse the tokens into an array of doubles. If any token is non-numeric, return null, or raise if ``strict``."""
    pixels = F.when(is_number_list(img), F.split(img, " ").try_cast("array<double>"))
    if strict:
        return pixels.when(
            img != "", F.raise_error(F.concat(F.lit("bad_token in img: "), img))
        )
    return pixels
