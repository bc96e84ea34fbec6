"""Tests for binary format helpers against published values and independent implementations."""

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardwright.formats import example, jpeg, radiance, tfrecord
from shardwright.formats.crc32c import crc32c
from tests import plain, samples
from tests.model import decode_jpegs

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

features = st.dictionaries(
    st.text(max_size=5),
    st.one_of(
        st.just(("none", [])),
        st.tuples(st.just("bytes"), st.lists(st.binary(max_size=200))),
        st.tuples(st.just("float"), st.lists(st.floats(width=32, allow_nan=False))),
        st.tuples(st.just("int64"), st.lists(st.integers(-(2**63), 2**63 - 1))),
    ),
)


def to_features_array(rows: list[dict | None]) -> pa.Array:
    def to_entries(row: dict) -> list[dict]:
        return [
            {"name": name, f"{kind}_list": values}
            for name, (kind, values) in row.items()
        ]

    return pa.array(
        [None if row is None else to_entries(row) for row in rows],
        samples.FEATURES_TYPE,
    )


def test_crc32c_matches_published_test_vectors():
    assert crc32c([b"123456789", bytes(32), b""]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0,
    ]


def test_crc32c_matches_reference_for_mixed_lengths():
    rng = np.random.default_rng(0)
    chunks = [
        rng.bytes(size) for size in (*range(130), 1020, 1021, 16380, 16381, 600_000)
    ]
    assert crc32c(chunks).tolist() == list(map(plain.crc32c, chunks))


def test_labelled_record_serializes_to_expected_bytes():
    record = example.encode(to_features_array([{plain.LABEL: ("int64", [1002])}]))[
        0
    ].as_py()
    assert tfrecord.frame_records([record])[0] == bytes.fromhex(
        "1f00000000000000 514b4418"
        "0a1d0a1b0a11696d6167652f636c6173732f6c6162656c12061a040a02ea07 9cd58149"
    )


@deterministic_settings
@given(st.lists(st.none() | features, max_size=4))
def test_examples_encode_canonically_and_round_trip(rows):
    column = to_features_array([{"sliced off": ("int64", [1])}, *rows])[1:]
    for row, record in zip(rows, example.encode(column).to_pylist(), strict=True):
        if row is None:
            assert record is None
            continue
        assert record == plain.example(dict(sorted(row.items())))
        expected = [
            (
                name,
                *(
                    values if kind == list_kind else None
                    for list_kind in plain.KINDS.values()
                ),
            )
            for name, (kind, values) in sorted(row.items())
        ]
        assert example.decode(record) == (expected, len(row))


def test_encode_rejects_null_list_element():
    with pytest.raises(ValueError, match="null"):
        example.encode(to_features_array([{"a": ("int64", [1, None])}]))


def test_decoding_feature_subset_still_validates_entire_record():
    # Synthetic record whose second feature has a truncated float (three bytes instead of four).
    truncated_float = plain.field(2, plain.field(2, plain.field(1, b"123")))
    malformed = plain.field(
        1, plain.field(1, plain.field(1, b"x" * 50) + truncated_float)
    )
    assert example.decode(samples.record(1), [plain.LABEL]) == (
        [(plain.LABEL, None, None, [1])],
        8,
    )
    assert example.decode(samples.record(1) + malformed, [plain.LABEL]) == (None, None)


def test_frame_scan_matches_reference_after_truncation_or_corruption():
    shard = samples.shard(b"first", b"", b"the third")
    for offset in range(len(shard)):
        for content in (shard[:offset], samples.corrupt_byte(shard, offset)):
            spans = list(tfrecord.scan_frames_in_bytes(content))
            assert spans == list(
                tfrecord.scan_frames_in_file(io.BytesIO(content), len(content))
            )
            for (start, end, error), expected in zip(
                spans, plain.frames(content), strict=True
            ):
                status = (
                    "intact"
                    if tfrecord.verify_checksums([content[start:end]])[0]
                    else "bad_data"
                )
                assert (start, error or status) == expected[:2]


@pytest.mark.parametrize(
    ("pixel", "linear", "levels"),
    [
        ((9, 9, 9, 0), (0, 0, 0), (0, 0, 0)),
        ((128, 128, 128, 128), (0.5, 0.5, 0.5), (188, 188, 188)),
        ((128, 64, 32, 129), (1, 0.5, 0.25), (255, 188, 137)),
        ((128, 128, 128, 131), (4, 4, 4), (255, 255, 255)),
    ],
)
def test_hdr_pixels_convert_to_known_linear_and_srgb_values(pixel, linear, levels):
    rgbe = radiance.decode(samples.hdr(np.uint8([[pixel]])))
    assert tuple(radiance.rgbe_to_linear(rgbe)[0, 0]) == linear
    assert tuple(radiance.rgbe_to_srgb(rgbe)[0, 0]) == levels


@pytest.mark.parametrize("run_coded", [False, True])
def test_hdr_decode_returns_complete_image_or_none(run_coded):
    pixels = samples.make_rgbe(17, 3)
    content = samples.hdr(pixels, run_coded)
    assert np.array_equal(radiance.decode(content), pixels)
    for offset in range(len(content)):
        assert radiance.decode(content[:offset]) is None
        corrupted = samples.corrupt_byte(content, offset)
        actual = radiance.decode(corrupted)
        expected = plain.decode_hdr_pixels(corrupted)
        assert actual is expected is None or np.array_equal(
            radiance.rgbe_to_linear(actual), expected
        )


def test_jpeg_header_requires_complete_frame_segment():
    content = samples.jpeg(
        300, 2, before=b"\xff\xff" + samples.segment(0xE1, samples.jpeg(1, 1))
    )
    assert jpeg.read_header(content) == (300, 2, 3, False)
    assert not any(jpeg.read_header(content[:offset]) for offset in range(len(content)))


def test_encoded_jpegs_decode_in_java(spark, tmp_path):
    noise = np.random.default_rng(0).integers(0, 256, (19, 33, 3), np.uint8)
    checkerboard = np.uint8(255) * (np.indices((16, 16, 3))[:2].sum(axis=0) % 2).astype(
        np.uint8
    )
    multi_strip = samples.make_rgbe(4001, 600)[..., :3]
    images = [
        noise,
        noise[:1, :1],
        checkerboard,
        np.zeros((8, 8, 3), np.uint8),
        multi_strip,
    ]

    decoded = decode_jpegs(
        spark, tmp_path / "seen", [jpeg.encode(image, 100) for image in images]
    )

    for actual, expected in zip(decoded, images, strict=True):
        assert np.abs(actual.astype(int) - expected).max() <= 4
    assert (
        len(jpeg.encode(noise, 1))
        < len(jpeg.encode(noise, 50))
        < len(jpeg.encode(noise, 92))
    )
