"""Small test inputs covering edge cases. All files, including corrupt ones, are synthetic."""

from __future__ import annotations

import math
import struct
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests import plain
from tests.plain import LABEL, example, field, frame

START_TIME = datetime(2024, 3, 1, 23, 30)
HDR_HEADER = b"#?RADIANCE\nFORMAT=32-bit_rle_rgbe\n\n"


def make_rgbe(
    width: int, height: int, seed: int = 0, exponent: int = 128
) -> np.ndarray:
    """Build a smooth RGBE gradient that is asymmetric, so flips and rotations are detectable."""
    y, x = np.mgrid[:height, :width]
    channels = [
        60 + 120 * x // width,
        50 + 140 * y // height,
        np.full_like(x, 40 + 13 * seed % 200),
    ]
    return np.dstack([*channels, np.full_like(x, exponent)]).astype(np.uint8)


def hdr(pixels: np.ndarray, run_coded: bool = False) -> bytes:
    height, width, _ = pixels.shape
    scanlines = [
        _run_length_encode(line) if run_coded else line.tobytes() for line in pixels
    ]
    return HDR_HEADER + f"-Y {height} +X {width}\n".encode() + b"".join(scanlines)


def _run_length_encode(scanline: np.ndarray) -> bytes:
    encoded = bytes([2, 2, *divmod(len(scanline), 256)])
    for channel in scanline.T:
        for start in range(0, len(channel), 100):
            chunk = channel[start : start + 100].tobytes()
            is_run = len(set(chunk)) == 1
            encoded += (
                bytes([128 + len(chunk), chunk[0]])
                if is_run
                else bytes([len(chunk)]) + chunk
            )
    return encoded


def segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def jpeg(
    width=8, height=6, components=3, marker=0xC0, precision=8, before=b"", scan=b""
) -> bytes:
    """Build a JPEG header followed by arbitrary bytes. Packing only parses the header."""
    frame_header = struct.pack(">BHHB", precision, height, width, components) + bytes(
        3 * components
    )
    return b"\xff\xd8" + before + segment(marker, frame_header) + scan


def record(
    label: int, name: str = "gone/1_rgb.jpg", changes: dict | None = None
) -> bytes:
    """Build a serialized image Example. ``changes`` overrides features; None values remove them."""
    features = plain.base_features(name, jpeg(scan=name.encode()), label) | (
        changes or {}
    )
    return example(
        {key: feature for key, feature in features.items() if feature is not None}
    )


def shard(*records: bytes) -> bytes:
    return b"".join(map(frame, records))


def corrupt_byte(data: bytes, offset: int) -> bytes:
    corrupted = bytearray(data)
    corrupted[offset] ^= 1
    return bytes(corrupted)


def hdr_files() -> dict[str, bytes | None]:
    rle_prefix = HDR_HEADER + b"-Y 1 +X 8\n\x02\x02\x00\x08"
    return {
        "van/day/1_rgb.hdr": hdr(make_rgbe(17, 9, 1)),
        "van/day/1_empty_rgb.hdr": hdr(make_rgbe(17, 9, 1), run_coded=True),
        "van/day/2_rgb.hdr": hdr(make_rgbe(300, 4, 2, 131), run_coded=True)
        + b"trailing",
        "van/day/2_rgb.HDR": hdr(make_rgbe(8, 8, 3)),
        "van/day/3_rgb.hdr": hdr(make_rgbe(8, 8, 4))[:-1],
        "van/day/3_rgb.Hdr": hdr(make_rgbe(9, 200, 5, 127)),
        "cone/.hidden [1] é%20=.hdr": hdr(make_rgbe(1, 1, 6)),
        "cone/v1.0/black.x.hdr": hdr(make_rgbe(3, 2, 7, 0)),
        "cone/_rgbe.hdr": hdr(make_rgbe(2, 5, 8)).replace(
            b"#?RADIANCE", b"#?RGBE\nEXPOSURE=2"
        ),
        "huge/a.hdr": hdr(make_rgbe(8, 8, 9)),
        "nobody/a.hdr": hdr(make_rgbe(12, 8, 10, 255)),
        ".hdr": hdr(make_rgbe(4, 4, 11, 1)),
        "bad/null.hdr": None,
        "bad/empty.hdr": b"",
        "bad/false_size.hdr": HDR_HEADER + b"-Y 900000 +X 900000\n1234",
        "bad/zero_size.hdr": HDR_HEADER + b"-Y 0 +X 4\n",
        "bad/zero_run.hdr": rle_prefix + bytes(40),
        "bad/long_run.hdr": rle_prefix + b"\x89\x01" * 4,
        "bad/no_format.hdr": b"#?RADIANCE\n\n-Y 1 +X 1\n1234",
        "bad/a.hdr.tmp": hdr(make_rgbe(2, 2)),
        "old.hdr/notes": b"no picture",
    }


def image_files() -> dict[str, bytes | None]:
    valid_files = {
        f"van/take/{n}_rgb.jpg": jpeg(8 + n % 5, scan=b"%d" % n) for n in range(270)
    }
    return valid_files | {
        "van/take/1_empty_rgb.jpg": jpeg(9, scan=b"fits"),
        "van/take/2_empty_rgb.jpg": jpeg(99),
        "van/take/3_empty_rgb.jpg": b"broken",
        "van/take/4_empty_rgb.jpg": b"",
        "van/take/5_empty_rgb.jpg": None,
        "van/take/orphan_empty_rgb.jpg": jpeg(),
        "van/night/same_rgb.jpg": jpeg(scan=b"van/night/same_rgb.jpg"),
        "cone/plain.JPEG": jpeg(4, 4, components=1),
        "cone/_x/[b]{2}#é%20=😀 .Jpg": jpeg(17, 9, marker=0xC2),
        "cone/.é.jpg": jpeg(5, 7, 4, before=b"\xff" + segment(0xE1, jpeg(1, 1))),
        "cone2/a_RGB.jpg": jpeg(),
        "rig_rgb/a_rgb.jpg": jpeg(),
        "rig_empty_rgb/a_empty_rgb.jpg": jpeg(),
        "root.jpg": jpeg(),
        "cone/null.jpg": None,
        "cone/empty.jpg": b"",
        "cone/cut.jpg": jpeg()[:-1],
        "cone/deep.jpg": jpeg(precision=12),
        "cone/arithmetic.jpg": jpeg(marker=0xC9),
        "cone/notes.TXTÉ": b"no picture",
        "cone/a.": b"dot",
        "cone/v1.2/readme": b"no extension",
    }


def converted_files() -> dict[str, bytes | None]:
    return {
        "van/day/2_rgb.jpeg": jpeg(3, 4),
        "van/day/1_empty_rgb.jpeg": b"broken",
        "van/day/1_rgb.jpeg": jpeg(17, 9),
        "van/take/6_rgb.jpg": jpeg(scan=b"also in the image tree"),
        "van/take/6_empty_rgb.jpg": jpeg(scan=b"only here"),
        "Huge/a.jpeg": None,
    }


def _edge_case_records() -> list[bytes]:
    unpacked_ints = field(3, b"\x08\x04\x08\x05")
    unknown_field = b"\x48\x01"
    entry = field(
        1,
        field(2, unpacked_ints + unknown_field)
        + unknown_field
        + field(1, LABEL.encode()),
    )
    edge_case_features = {
        "": ("float", [math.nan, -0.0, math.inf]),
        "split": ("int64", [-(2**63), 2**63 - 1]),
        "Split": ("none", []),
        "blank": ("bytes", []),
    }
    return [
        record(2, changes=edge_case_features),
        record(9) + field(1, entry) + unknown_field,
        record(0, changes={LABEL: None}),
        record(0, changes={LABEL: ("int64", [])}),
        record(0, changes={LABEL: ("bytes", [b"7"])}),
        record(0, changes={LABEL: ("float", [7.0])}),
        record(2**40),
        record(
            -7, changes={"image/filename": ("bytes", [b"\xff"]), "image/encoded": None}
        ),
        record(
            204817,
            "two\nlines",
            {"image/width": ("int64", [99]), "image/format": ("none", [])},
        ),
        record(
            3,
            changes={
                "image/encoded": ("bytes", [b""]),
                "image/bg_encoded": ("bytes", []),
            },
        ),
        record(3, changes=plain.background_features("kept", b"")),
        b"",
        b"\xffnot an example",
    ]


def shard_files() -> dict[str, bytes | None]:
    def make_manifest(*args) -> bytes:
        return plain.manifest_text(*args).encode()

    names = [f"van/take/{n}_rgb.jpg" for n in range(8)]
    names += ["van/night/same_rgb.jpg", "cone/null.jpg", "../outside_rgb.jpg"]
    valid_shard = shard(record(1), record(1), record(1002))
    return {
        "packed/a.tfrecord": shard(*(record(1, name) for name in names)),
        "packed/a.metadata": make_manifest("packed/a.tfrecord", names),
        "packed/many.TFRecord": shard(
            *(record(n % 2, f"gone/{n % 50}") for n in range(140))
        ),
        "packed/many.metadata": b"# Generated meta-data file\nWorker ID:     \n",
        "packed/odd.tfrecord": shard(*_edge_case_records()),
        "packed/odd": shard(record(5)),
        "packed/bad_data": corrupt_byte(valid_shard, 20),
        "packed/bad_data.metadata": make_manifest(
            "packed/bad_data", ["x", "x", " x\r"]
        ),
        "packed/bad_length": corrupt_byte(valid_shard, len(frame(record(1))) + 1),
        "packed/bad_length.metadata": make_manifest("renamed", ["merged/2"])
        + b"unfinished",
        "packed/cut": valid_shard[:-1],
        "packed/cut.metadata": make_manifest(
            "packed/cut", ["", "merged/loop1"], 7, 10**17
        ),
        "packed/stub": valid_shard + b"tail",
        "packed/stub.metadata": None,
        "packed/empty": b"",
        "packed/empty.metadata": make_manifest("packed/empty", []),
        "packed/null": None,
        "packed/null.metadata": make_manifest(
            "packed/null", ["packed/empty", "merged/self"]
        ),
        "packed/notes": b"a note without an extension",
        "packed/notes.metadata": make_manifest("packed/notes", ["é"])[:-2] + b"\n",
        "packed/other.METADATA": make_manifest("packed/other", ["root.jpg"]),
        "packed/a.": valid_shard,
        "merged/0.metadata": make_manifest(
            "merged/0", ["packed/a.tfrecord", "packed/a.metadata"]
        ),
        **{
            f"merged/{n}.metadata": make_manifest("x", [f"merged/{n - 1}"])
            for n in range(1, 12)
        },
        "merged/loop1.metadata": make_manifest(
            "merged/loop1", ["merged/loop2.TFRECORD"]
        ),
        "merged/loop2.metadata": make_manifest(
            "merged/loop2", ["merged/loop1", "merged/11"]
        ),
        "merged/self.metadata": make_manifest("merged/self", ["merged/self"]),
        "_root😀": shard(record(12)),
        "_root～": shard(record(12, "other")),
    }


def class_files() -> dict[str, bytes | None]:
    valid_files = {
        f"class_01002/{n * 4 // 3:05d}.tfrecord": shard(record(1002, "x" * n))
        for n in range(60)
    }
    return valid_files | {
        "class_00001/00007.tfrecord": shard(record(1), record(1, "second")),
        "class_00001/00099.TFRECORD": shard(record(2)),
        "class_00001/.hidden": shard(record(0, changes={LABEL: None})),
        "class_1/00500.tfrecord": shard(b"\xffnot an example"),
        "+0000000000001/x": corrupt_byte(shard(record(1), record(1)), 20),
        "class_-0007/000000000000000041.tfrecord": shard(record(-7)),
        "class_00003/00002.tfrecord": None,
        "class_00003/empty": b"",
        "class_00003/short": b"12345",
        "class_00003/notes.txt": b"a note that is long enough",
        "2147483647/a": shard(b""),
        "2147483648/a": shard(record(0)),
        "class_1099511627776/00003.tfrecord": shard(record(2**40)),
        "class_00002/old/00001.tfrecord": shard(record(2)),
        "class_ 2/a": shard(record(2)),
        "Class_2/a": shard(record(2)),
        "class_class_2/a": shard(record(2)),
        "class_٢/a": shard(record(2)),
        "12": shard(record(12)),
    }


def hdr_uploads() -> list[tuple]:
    def make_upload(
        upload_id: int, path: str, hour: int, content: bytes | None = b""
    ) -> tuple:
        payload = (
            hdr(make_rgbe(8 + upload_id, 8, upload_id)) if content == b"" else content
        )
        return upload_id, path, START_TIME + timedelta(hours=hour), payload

    rows = [
        make_upload(1, "van/day/1_rgb.hdr", 5),
        make_upload(2, "van/day/1_rgb.hdr", 1),
        make_upload(3, "van/day/1_rgb.hdr", 9, b"broken"),
        make_upload(4, "new/a.hdr", 2),
        make_upload(5, "new/a.HDR", 2),
        make_upload(6, "van/day/2_rgb.hdr", 3, None),
        make_upload(7, "bad/null.hdr", 3),
        make_upload(8, "new/notes.txt", 3),
    ]
    return rows + rows[::2]


def example_rows() -> list[tuple]:
    def entry(name: str, **value_lists) -> dict:
        return {"name": name, **value_lists}

    noise = np.random.default_rng(0).normal(0, 0.3, (90, 12))
    rows = []
    for n in range(90):
        label = [1, 1, 1, -7, 204817, 2**40][n % 6] if n < 80 else 1
        vector = (noise[n] + np.eye(12)[label % 11] * 3).tolist()
        rows.append(
            [
                entry(LABEL, int64_list=[label]),
                entry("image/embedding", float_list=vector),
            ]
        )
    rows += [
        None,
        [],
        [entry(""), entry("b", bytes_list=[b"", b"\xff"]), entry("f", float_list=[])],
        [entry("f", float_list=[]), entry("b", bytes_list=[b"", b"\xff"]), entry("")],
        [entry(LABEL, int64_list=[4]), entry(LABEL, bytes_list=[b"4"])],
        [entry(LABEL, float_list=[4.0]), entry(LABEL, int64_list=[5, -6])],
        [entry(LABEL, int64_list=[])],
        [
            entry(LABEL, int64_list=[1]),
            entry("image/embedding", float_list=[math.nan] * 12),
        ],
        [
            entry(LABEL, int64_list=[1]),
            entry("image/embedding", float_list=[-math.inf] * 12),
        ],
    ]
    return [(5 * (n - 40) + n % 3, features) for n, features in enumerate(rows)][::-1]


PACK_RUNS = [
    (9, "van", "late-", 64, 77, "/1", None, None, None, None, None),
    (
        1,
        "van",
        "t-",
        100,
        None,
        None,
        None,
        True,
        None,
        900,
        ["a=1", "a=b=c", "x", None, "=e"],
    ),
    (2, "cone", None, None, -7, None, None, True, "a:b:c", None, [f"{LABEL}=8"]),
    (3, "van/take/", None, 2, 3, "_empty_", "zzz", True, "_empty_rgb:_rgb", None, []),
    (
        4,
        "van/night",
        None,
        5,
        4,
        None,
        None,
        True,
        None,
        None,
        ["image/bg_filename=none"],
    ),
    (5, "cone2", None, 5, 5, None, "", None, None, None, None),
    (6, "rig_rgb", None, 0, 6, None, None, None, None, None, None),
    (7, "", None, 5, 7, None, None, None, None, None, None),
    (8, None, None, 5, 8, None, None, None, None, None, None),
    (10, "huge", None, 5, 2**31, None, None, None, None, None, None),
    (11, "van/take/1_rgb.jpg", None, 5, 1, None, None, None, None, None, None),
]
MERGE_RUNS = [
    (1, None, None, 16, 7),
    (2, "-7,+1,,1-1", "mix_", None, 3),
    (3, "9-4", "a", 0, 0),
    (4, "1000-2147483647,1002", None, 500, None),
    (5, "500-600", None, 5, 5),
    *(
        (n, class_filter, None, 5, 5)
        for n, class_filter in enumerate(["1, 2", "-7-3", "1-", "2147483648", "1\n"], 6)
    ),
]
EMBEDDINGS = [(n * 7 % 300 - 20, [float(n), 0.5], n % 3) for n in range(290)] + [
    (1000, None, None),
    (1001, [], 1),
    (1002, [1.0, None], 1),
    (1003, [math.nan, math.inf, -0.0], -5),
]

_FEATURE_ENTRY_TYPE = pa.struct(
    {
        "name": pa.string(),
        "bytes_list": pa.list_(pa.binary()),
        "float_list": pa.list_(pa.float32()),
        "int64_list": pa.list_(pa.int64()),
    }
)
FEATURES_TYPE = pa.list_(_FEATURE_ENTRY_TYPE)
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_FILE_COLUMNS = dict(
    rel_path=_TEXT,
    folder=_TEXT,
    modified_at=_TIME,
    size_bytes=_LONG,
    content=pa.binary(),
)
_PACK_RUN_COLUMNS = dict(
    run_id=_LONG,
    input_dir=_TEXT,
    prefix=_TEXT,
    shard_size=_INT,
    image_class=_LONG,
    file_filter=_TEXT,
    file_blacklist=_TEXT,
    include_background=pa.bool_(),
    background_remap=_TEXT,
    background_class=_LONG,
    extra_args=pa.list_(_TEXT),
)
_MERGE_RUN_COLUMNS = dict(
    run_id=_LONG, class_filter=_TEXT, prefix=_TEXT, shard_size=_INT, max_count=_INT
)


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def file_table(files: dict[str, bytes | None]) -> pa.Table:
    """Build a file listing table with every third row duplicated and stale ``size_bytes``."""
    rows = [
        (
            path,
            path.split("/")[0] if "/" in path else None,
            START_TIME + timedelta(hours=n % 50),
            n,
            content,
        )
        for n, (path, content) in enumerate(files.items())
    ]
    return _table(rows + rows[::3], **_FILE_COLUMNS)


def uploads_table(rows: list[tuple]) -> pa.Table:
    return _table(
        rows, upload_id=_LONG, rel_path=_TEXT, uploaded_at=_TIME, content=pa.binary()
    )


def write_tables(folder: Path, empty: bool = False) -> None:
    tables = {
        "hdr_files": file_table(hdr_files()),
        "image_files": file_table(image_files()),
        "shard_files": file_table(shard_files()),
        "class_files": file_table(class_files()),
        "converted_files": file_table(converted_files()),
        "hdr_uploads": uploads_table(hdr_uploads()),
        "example_rows": _table(
            example_rows(), example_id=_LONG, features=FEATURES_TYPE
        ),
        "embeddings": _table(
            EMBEDDINGS, vec_id=_LONG, embedding=pa.list_(pa.float32()), label=_INT
        ),
        "pack_runs": _table(PACK_RUNS, **_PACK_RUN_COLUMNS),
        "merge_runs": _table(MERGE_RUNS, **_MERGE_RUN_COLUMNS),
    }
    for name, table in tables.items():
        pq.write_table(table[:0] if empty else table, folder / f"{name}.parquet")


def write_tree(folder: Path, files: dict[str, bytes | None]) -> Path:
    """Write the files to disk under ``folder``, skipping any whose content is None."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        if content is not None:
            (folder / path).parent.mkdir(parents=True, exist_ok=True)
            (folder / path).write_bytes(content)
    return folder


def read_tree(folder: Path) -> dict[str, bytes]:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in files}
