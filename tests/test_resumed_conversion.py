"""A resumed conversion uses each JPEG's embedded ConversionNote to skip up-to-date files."""

import os
import zlib

import pytest

from shardwright.formats.conversion_note import HEADER_READ_BYTES, ConversionNote
from shardwright.formats.jpeg import encode
from shardwright.operators.image_options import ImageOptions
from shardwright.plans.convert import hdr_to_jpeg
from tests import plain, samples
from tests.model import assert_rows
from tests.samples import read_tree, write_tree
from tests.test_real_folders import make_files_df, get_file_stats, touched


def make_hdr_capture(width, seed=0):
    return samples.hdr(samples.make_rgbe(width, 8, seed))


@pytest.fixture
def spy(tmp_path):
    """Options that log each converted image's width, and a function to read and clear the log."""
    log_path = tmp_path / "widths"
    log_path.touch()

    def log_width(image):
        with log_path.open("a") as file:
            print(image.shape[1], file=file)
        return image

    def pop_converted_widths():
        widths = sorted(map(int, log_path.read_text().split()))
        log_path.write_text("")
        return widths

    return ImageOptions((log_width,), ("-spy",)), pop_converted_widths


def test_conversion_note_is_read_only_from_complete_file():
    raw_jpeg = encode(samples.make_rgbe(8, 8)[..., :3], 92)
    note = ConversionNote(
        "a" * 16,
        "b" * 32,
        2**62,
        *[65535] * 4,
        1 / 30_000,
        len(raw_jpeg),
        zlib.crc32(raw_jpeg),
    )
    annotated = note.attach(raw_jpeg)

    assert ConversionNote.read(annotated[:HEADER_READ_BYTES], len(annotated)) == note
    assert note.vouches_for(annotated) and not note.vouches_for(
        samples.corrupt_byte(annotated, len(annotated) - 5)
    )
    assert plain.parse_jpeg_header(annotated) == plain.parse_jpeg_header(raw_jpeg)
    invalid_files = [
        raw_jpeg,
        annotated + b"\0",
        annotated.replace(b"65535", b"6553\xff"),
    ]
    for content in invalid_files + [annotated[:end] for end in range(len(annotated))]:
        assert ConversionNote.read(content[:HEADER_READ_BYTES], len(content)) is None


def test_equivalent_options_have_same_digest():
    def get_digests(*option_specs):
        return {ImageOptions.parse(spec).digest for spec in option_specs}

    equivalent = "-flip  -resize 50%", [
        "-quality 92",
        "-filter Lanczos",
        "-flip",
        "-resize 50%",
    ]
    different = [
        "",
        "-quality 91",
        "-resize 50% -flip",
        "-flip -filter box -resize 50%",
    ]
    assert len(get_digests(*equivalent)) == 1
    assert len(get_digests(*equivalent, *different, "-flip -resize 51%")) == 6


@pytest.mark.parametrize("kind", ["folder", "large table"])
def test_resume_converts_nothing_when_up_to_date(
    spark, request, tmp_path, output, spy, kind
):
    options, pop_converted_widths = spy
    if kind == "folder":
        source = write_tree(tmp_path / "in", samples.hdr_files())
    else:
        request.getfixturevalue("as_if_large")
        source = make_files_df(spark, samples.hdr_files())
    initial = hdr_to_jpeg(spark, source, output, options)
    before = get_file_stats(output)
    assert pop_converted_widths()

    resumed = hdr_to_jpeg(spark, source, output, options, resume=True)

    assert (pop_converted_widths(), get_file_stats(output)) == ([], before)
    assert_rows(
        resumed.written.where("kept").drop("kept"),
        initial.written.drop("kept").collect(),
    )


def test_resume_reconverts_only_stale_missing_or_invalid_outputs(
    spark, tmp_path, output, spy
):
    options, pop_converted_widths = spy
    names = ["cut", "lost", "foreign", "touched", "edited", "backdated", "fine"]
    files = {
        f"{name}.hdr": make_hdr_capture(width)
        for width, name in enumerate(names, start=1)
    }
    files |= {
        "outdone.HDR": make_hdr_capture(8),
        "rival.HDR": make_hdr_capture(9),
        "rival.hdr": b"unreadable",
    }
    source = write_tree(tmp_path / "in", files)
    hdr_to_jpeg(spark, source, output, options)
    pop_converted_widths()

    (output / "lost.jpeg").unlink()
    write_tree(output, {"cut.jpeg": read_tree(output)["cut.jpeg"][:-1]})
    write_tree(output, {"foreign.jpeg": samples.jpeg()})
    write_tree(
        source,
        {"touched.hdr": make_hdr_capture(4), "edited.hdr": make_hdr_capture(5, seed=1)},
    )
    write_tree(
        source,
        {"backdated.hdr": make_hdr_capture(16), "outdone.hdr": make_hdr_capture(18)},
    )
    for name in ("backdated.hdr", "outdone.hdr"):
        os.utime(source / name, (0, 0))
    before = get_file_stats(output)

    report = hdr_to_jpeg(spark, source, output, options, resume=True).report

    reconverted = {f"{name}.jpeg" for name in {*names, "outdone"} - {"touched", "fine"}}
    assert (pop_converted_widths(), touched(output, before)) == (
        [1, 2, 3, 5, 16, 18],
        reconverted,
    )
    assert report.counts == {"ok": 9, "superseded": 1, "unreadable": 1}
    hdr_to_jpeg(spark, source, tmp_path / "unbroken", options)
    assert read_tree(output) == read_tree(tmp_path / "unbroken")


def test_checksums_detect_changes_missed_by_mtime_and_size(
    spark, tmp_path, output, spy
):
    options, pop_converted_widths = spy
    files = {
        "rotten.hdr": make_hdr_capture(1),
        "swapped.hdr": make_hdr_capture(2),
        "fine.hdr": make_hdr_capture(3),
    }
    source = write_tree(tmp_path / "in", files)
    hdr_to_jpeg(spark, source, output, options)
    pop_converted_widths()
    # Simulate corruption: flip one output byte, and change a source's pixels but backdate its mtime.
    original_jpeg = read_tree(output)["rotten.jpeg"]
    write_tree(
        output,
        {"rotten.jpeg": samples.corrupt_byte(original_jpeg, len(original_jpeg) - 5)},
    )
    os.utime(
        write_tree(source, {"swapped.hdr": make_hdr_capture(2, seed=1)})
        / "swapped.hdr",
        (0, 0),
    )

    for checksums, expected_widths in [(False, []), (True, [1, 2]), (True, [])]:
        hdr_to_jpeg(spark, source, output, options, resume=True, checksums=checksums)
        assert pop_converted_widths() == expected_widths

    hdr_to_jpeg(spark, source, tmp_path / "unbroken", options)
    assert read_tree(output) == read_tree(tmp_path / "unbroken")
