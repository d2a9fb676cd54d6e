"""Tests for image decoding and resizing. The corrupt files are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from photomill.functions import pixels
from photomill.operators import images
from tests.support import brute_force, handmade
from tests.support.compare import index_by_key, executed_plan
from tests.support.handmade import (
    decoded_images,
    solid_jpeg,
    make_df,
    random_image,
    png,
)

SIDE_LENGTHS = st.integers(1, 120)


def decode_all(spark, contents):
    df = spark.createDataFrame(
        list(enumerate(contents)), "id int, content binary"
    ).coalesce(1)
    rows = index_by_key(images.decode(df), "id")
    return [brute_force.pixel_samples(rows[index]) for index in range(len(contents))]


def encode_jpeg(spark, pixel_array):
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(png(pixel_array))
    )
    output = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", output)
    return bytes(output.toByteArray())


@given(
    source=st.tuples(SIDE_LENGTHS, SIDE_LENGTHS),
    target=st.tuples(SIDE_LENGTHS, SIDE_LENGTHS),
)
@settings(max_examples=60, deadline=None, database=None)
def test_resize_is_exact_for_arbitrary_sizes(source, target):
    image = random_image(0, *source)
    assert np.array_equal(
        pixels.resize(image, target), brute_force.resize(image, target)
    )


def test_resize_is_exact_for_large_image():
    image = random_image(1, 900, 1200)
    assert np.array_equal(pixels.resize(image, (224, 224)), brute_force.resize(image))


@pytest.mark.parametrize("level", [0, 1, 128, 255])
def test_resize_preserves_solid_colour(level):
    assert (
        pixels.resize(np.full((37, 500, 3), level, np.uint8), (224, 224)) == level
    ).all()


def test_resize_matches_pillow():
    pillow = pytest.importorskip("PIL.Image")
    image = random_image(2, 100, 330)
    expected = np.asarray(pillow.fromarray(image).resize((224, 224)))
    assert np.array_equal(pixels.resize(image, (224, 224)), expected)


def test_png_decodes_exactly_to_grey_bgr_or_bgra(spark):
    grey, grey_alpha, rgb, rgba = (random_image(n, channels=n) for n in (1, 2, 3, 4))
    grey_16bit = grey.astype(np.uint16) * 257
    decoded = decode_all(
        spark, [png(image) for image in (grey, grey_alpha, grey_16bit, rgb, rgba)]
    )
    expected = (
        grey,
        grey_alpha[:, :, :1],
        grey,
        rgb[:, :, ::-1],
        rgba[:, :, [2, 1, 0, 3]],
    )
    assert all(map(np.array_equal, decoded, expected))


def test_one_bit_png_decodes_to_greyscale(spark):
    jvm = spark._jvm
    output = spark._jvm.java.io.ByteArrayOutputStream()
    buffered_image_cls = jvm.java.awt.image.BufferedImage
    image = buffered_image_cls(2, 1, buffered_image_cls.TYPE_BYTE_BINARY)
    image.setRGB(1, 0, -1)
    jvm.javax.imageio.ImageIO.write(image, "png", output)
    assert decode_all(spark, [bytes(output.toByteArray())])[0].tolist() == [
        [[0], [255]]
    ]


def test_jpeg_preserves_channel_order_and_grey_levels(spark):
    colour = np.full((16, 24, 3), (200, 100, 10), np.uint8)
    grey = np.full((8, 8, 1), 77, np.uint8)
    decoded = decode_all(spark, [encode_jpeg(spark, colour), encode_jpeg(spark, grey)])
    np.testing.assert_allclose(decoded[0], colour[:, :, ::-1], atol=2)
    np.testing.assert_allclose(decoded[1], grey, atol=1)


def test_jpeg_colour_conversion_matches_hand_computed_values(spark):
    def make_adobe_segment(transform: int) -> bytes:
        return handmade.jpeg_segment(
            0xEE, b"Adobe" + bytes([0, 100, 0, 0, 0, 0, transform])
        )

    # YCbCr (100, 90, 170) converts to R = 100 + 1.402 * 42, G = 100 + 0.344 * 38 - 0.714 * 42 and
    # B = 100 - 1.772 * 38. CMYK is stored inverted, so RGB = stored CMY * stored K / 255.
    expected_by_jpeg = {
        solid_jpeg([77]): [77],
        solid_jpeg([100, 90, 170]): [159, 83, 33],
        solid_jpeg([128, 128, 128, 128]): [64, 64, 64],
        solid_jpeg([255, 100, 0, 204], make_adobe_segment(0)): [204, 80, 0],
        solid_jpeg([100, 90, 170, 255], make_adobe_segment(2)): [96, 172, 222],
        solid_jpeg([100, 90, 170, 51], make_adobe_segment(2)): [19, 34, 44],
    }
    for samples, expected in zip(
        decode_all(spark, list(expected_by_jpeg)), expected_by_jpeg.values()
    ):
        assert samples[:, :, ::-1].tolist() == [[expected] * 8] * 8


def test_decode_ignores_icc_profile(spark):
    awt_color = spark._jvm.java.awt.color
    untagged = encode_jpeg(spark, random_image(6, 32, 32))
    linear = bytes(
        awt_color.ICC_Profile.getInstance(awt_color.ColorSpace.CS_LINEAR_RGB).getData()
    )
    offset = untagged.index(b"\xff\xdb")
    tagged = [
        untagged[:offset]
        + handmade.jpeg_segment(0xE2, b"ICC_PROFILE\0\1\1" + profile)
        + untagged[offset:]
        for profile in (linear, b"damaged")
    ]
    baseline, *others = decode_all(spark, [untagged, *tagged])
    assert all(np.array_equal(samples, baseline) for samples in others)


def test_corrupt_files_fail_without_affecting_subsequent_files(spark):
    valid = encode_jpeg(spark, random_image(3, 64, 64))
    size_offset = valid.index(b"\xff\xc0") + 5
    huge_dimensions = (
        valid[:size_offset] + b"\xff\x00\xff\x00" + valid[size_offset + 4 :]
    )
    truncated = valid[:100], valid[:-900], png(random_image(4))[:-60]
    corrupt = [None, b"", b"junk", *truncated, huge_dimensions]
    baseline, *others = decode_all(
        spark, [valid] + [file for bad in corrupt for file in (bad, valid)]
    )
    assert [samples is None for samples in others[::2]] == [True] * len(corrupt)
    assert all(np.array_equal(samples, baseline) for samples in others[1::2])


def test_jpeg_decodes_with_missing_eoi_marker_or_trailing_bytes(spark):
    valid = encode_jpeg(spark, random_image(5, 64, 64))
    baseline, *others = decode_all(
        spark, [valid, valid[:-2], valid + b"trailing bytes"]
    )
    assert all(np.array_equal(samples, baseline) for samples in others)


def test_filters_on_decoded_fields_do_not_decode_again(spark):
    df = spark.range(1).selectExpr(
        "'a/b.jpg' path", "'a' label", "binary(string(id)) content"
    )
    assert executed_plan(images.find_image_issues(df)).count("decode_image(") == 1


def test_resize_returns_valid_image_table(spark):
    rows = decoded_images()
    tensors_df = images.normalize(
        images.resize(make_df(spark, "decoded_images", rows), (5, 7))
    )
    row = index_by_key(tensors_df, "origin")[rows[0][0]]
    expected = (
        brute_force.resize(brute_force.to_rgb(random_image(1, 100, 100)), (5, 7))
        / 127.5
        - 1
    )
    np.testing.assert_allclose(
        np.reshape(row["tensor"], row["shape"]), expected, atol=1e-6
    )
