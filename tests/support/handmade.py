"""A small synthetic photo dataset with deliberately corrupt files and malformed names."""

import os
import struct
import zlib
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

WIDTH = 1280

# Labels that would change or collide under incorrect quoting, trimming, decoding or case folding.
LABELS = [
    "Plum",
    "plum",
    "Plum ",
    'Fig, "Sun"',
    "Red+Gold",
    "100% Wild",
    "Late%20Pear",
    "Dor\N{LATIN SMALL LETTER E WITH ACUTE}e",
    "Dore\N{COMBINING ACUTE ACCENT}e",
]
ASCII_LABELS = [label for label in LABELS if label.isascii()]

_TIME = pa.timestamp("us", "UTC")
_FLOATS = pa.list_(pa.float32())
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_FILE_COLUMNS = {
    "path": _TEXT,
    "modification_time": _TIME,
    "length": _LONG,
    "content": pa.binary(),
}
_COLUMNS = {
    "image_files": _FILE_COLUMNS,
    "image_uploads": {"upload_id": _LONG, **_FILE_COLUMNS, "received_at": _TIME},
    "source_entries": {
        "folder": _TEXT,
        "entry_name": _TEXT,
        "is_dir": pa.bool_(),
        "size_bytes": _LONG,
        "modification_time": _TIME,
    },
    "class_folders": {"label": _TEXT, "created_at": _TIME},
    "bucket_writes": {
        "write_id": _LONG,
        "object_key": _TEXT,
        "size_bytes": _LONG,
        "last_modified": _TIME,
        "received_at": _TIME,
    },
    "decoded_images": {
        "origin": _TEXT,
        **dict.fromkeys(["height", "width", "n_channels", "mode"], _INT),
        "data": pa.binary(),
    },
    "feature_vectors": {"path": _TEXT, "label": _TEXT, "features": _FLOATS},
    "query_photos": {"photo_id": _LONG, "taken_at": _TIME, "features": _FLOATS},
    "model_layers": {
        "layer_no": _LONG,
        "layer_name": _TEXT,
        "kind": _TEXT,
        "stride": _INT,
        "activation": _TEXT,
        "shape": pa.list_(_INT),
        "weights": _FLOATS,
        "bias": _FLOATS,
    },
    "embeddings": {"vec_id": _LONG, "embedding": _FLOATS, "label": _INT},
}
TABLE_NAMES = list(_COLUMNS)


def table(name: str, rows: list[tuple]) -> pa.Table:
    columns = _COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet", row_group_size=40)
    return str(folder)


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def make_vector_df(
    spark: SparkSession, vectors: np.ndarray, labels: Sequence = (None,)
) -> DataFrame:
    """Build a feature DataFrame with sequentially numbered paths, cycling through `labels`."""
    rows = [
        (f"{i:06d}", labels[i % len(labels)], vector)
        for i, vector in enumerate(vectors)
    ]
    return make_df(spark, "feature_vectors", rows)


def write_tree(root: Path, files: list[tuple]) -> str:
    for path, mtime, _, content in files:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (mtime.timestamp(), mtime.timestamp()))
    return f"file:{root}"


def at(**offset: float) -> datetime:
    """Return `offset` past 2024-01-31 23:00 UTC, when time zones east of UTC are in February."""
    return datetime(2024, 1, 31, 23, tzinfo=UTC) + timedelta(**offset)


def png(pixels: np.ndarray) -> bytes:
    """Encode 8- or 16-bit greyscale, greyscale-alpha, RGB or RGBA pixels as a PNG."""
    height, width, channels = pixels.shape
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    scanlines = b"".join(
        b"\0" + row.tobytes() for row in pixels.astype(pixels.dtype.newbyteorder(">"))
    )
    return _png_file(width, height, 8 * pixels.itemsize, colour_type, scanlines)


def solid_png(size: int, rgb: tuple[int, int, int], n_rows: int | None = None) -> bytes:
    """Build a square, solid-colour 1-bit PNG. `n_rows` truncates the data but not the header height."""
    scanlines = bytes((1 + -(-size // 8)) * (n_rows or size))
    return _png_file(size, size, 1, 3, scanlines, palette=bytes(rgb) * 2)


def _png_file(
    width: int,
    height: int,
    bit_depth: int,
    colour_type: int,
    scanlines: bytes,
    palette=b"",
) -> bytes:
    def encode_chunk(chunk_type: bytes, payload: bytes) -> bytes:
        checksum = struct.pack(">I", zlib.crc32(chunk_type + payload))
        return struct.pack(">I", len(payload)) + chunk_type + payload + checksum

    chunks = [
        encode_chunk(
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0),
        ),
        encode_chunk(b"PLTE", palette) if palette else b"",
        encode_chunk(b"IDAT", zlib.compress(scanlines)),
        encode_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def jpeg_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def solid_jpeg(samples: Sequence[int], *segments: bytes) -> bytes:
    """Build an 8x8 baseline JPEG in which every pixel stores exactly the given channel values."""
    n, bits = len(samples), ""
    for dc in (8 * (sample - 128) for sample in samples):
        # Emit a 4-bit code for the DC coefficient's bit length, its value, then end-of-block.
        size = abs(dc).bit_length()
        bits += f"{size:04b}" + f"{(dc - (dc < 0)) % (1 << size):0{size}b}"[:size] + "0"
    scan = int(bits + "1" * (-len(bits) % 8), 2).to_bytes(-(-len(bits) // 8))
    tables = [
        jpeg_segment(0xDB, bytes([0] + [1] * 64)),
        jpeg_segment(
            0xC0, bytes([8, 0, 8, 0, 8, n]) + b"\1\21\0\2\21\0\3\21\0\4\21\0"[: 3 * n]
        ),
        jpeg_segment(0xC4, bytes([0x00, 0, 0, 0, 12, *[0] * 12, *range(12)])),
        jpeg_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
        jpeg_segment(
            0xDA, bytes([n, *(v for i in range(n) for v in (i + 1, 0)), 0, 63, 0])
        ),
    ]
    stuffed_scan = scan.replace(b"\xff", b"\xff\0")
    return b"".join([b"\xff\xd8", *segments, *tables, stuffed_scan, b"\xff\xd9"])


def random_image(
    seed: int, height: int = 12, width: int = 9, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def file(path: str, content: bytes, seconds: int = 0) -> tuple:
    return path, at(seconds=seconds), len(content), content


def upload(upload_id: int, path: str, content: bytes | None, seconds: int = 0) -> tuple:
    return (
        upload_id,
        path,
        at(seconds=seconds),
        len(content or b"lost"),
        content,
        at(days=1),
    )


def sample_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(1)
    embeddings = [(i, rng.normal(size=64), i % 3) for i in range(70)]
    embeddings += [(70, None, 1), (71, [1.0] * 63, None), (72, [np.nan] * 64, 0)]
    vectors = feature_vectors()
    query_vectors = [row[2] for row in vectors[:6] + vectors[-12:]] + list(
        rng.random((3, WIDTH))
    )
    return {
        "image_files": image_files(),
        "image_uploads": image_uploads(),
        "source_entries": source_entries(),
        "class_folders": [(label, None) for label in [*LABELS, "Empty", "_Hidden"]],
        "bucket_writes": bucket_writes(),
        "decoded_images": decoded_images(),
        "feature_vectors": vectors,
        "query_photos": [
            (i, None, features) for i, features in enumerate(query_vectors)
        ],
        "model_layers": model_layers(),
        "embeddings": embeddings,
    }


def image_files() -> list[tuple]:
    photos = [
        file(
            f"corpus/{ASCII_LABELS[i % len(ASCII_LABELS)]}/{i}.jpg",
            png(random_image(i)),
        )
        for i in range(49)
    ]
    return photos + [
        file("corpus/Plum/usual.jpg", png(random_image(50, 100, 100))),
        file("corpus/Plum/grey.jpg", png(random_image(51, 100, 100, 1))),
        file("corpus/Plum/alpha.jpg", png(random_image(52, 7, 300, 4))),
        file("corpus/Plum/0 (copy).jpg", png(random_image(0))),
        file("corpus/Plum/[a]{b}*12:30.jpg", png(random_image(53))),
        file("corpus/Plum/ripe=yes/deep.jpg", png(random_image(54, 1, 1))),
        file("corpus/stray.jpg", png(random_image(55))),
        file("outside.jpg", png(random_image(56))),
        file("corpus/Plum/junk.jpg", b"no image"),
        file("corpus/Plum/cut.jpg", png(random_image(57))[:40]),
        file("corpus/Plum/empty.jpg", b""),
        file("corpus/Plum/loud.JPG", png(random_image(58))),
        file("corpus/Plum/old.jpg.bak", png(random_image(59))),
        file("corpus/v1.2/README", b"text"),
        file("corpus/Plum/.thumb.jpg", png(random_image(60))),
        file("corpus/Plum/_a=b.jpg", png(random_image(61))),
        file("corpus/_trash/gone.jpg", b""),
    ]


def image_uploads() -> list[tuple]:
    existing = png(random_image(0))
    larger = png(random_image(70, 20))
    largest = png(random_image(71, 30))
    uploads = [
        upload(1, "corpus/Plum/new.jpg", png(random_image(72))),
        upload(2, "corpus/Plum/new.jpg", png(random_image(73))),
        upload(3, "corpus/Plum/0.jpg", larger),
        upload(4, "corpus/Plum/0.jpg", largest),
        upload(5, "corpus/Plum/0.jpg", larger),
        upload(6, "corpus/Plum/0.jpg", existing),
        upload(7, "corpus/plum/1.jpg", larger, seconds=-5),
        upload(8, "corpus/Plum /2.jpg", b"broken now", seconds=5),
        upload(9, "corpus/Plum/junk.jpg", larger, seconds=5),
        upload(10, "corpus/Plum/7.jpg", None, seconds=5),
        upload(11, "corpus/Plum/lost.jpg", None),
        upload(12, "corpus/Plum/notes.txt", larger),
        upload(13, "corpus/Unknown/a.jpg", png(random_image(74, channels=1))),
        upload(14, "corpus/Plum/14.jpg", png(random_image(75))),
        upload(15, "corpus/Plum/.new.jpg", larger),
        upload(16, "bare.jpg", larger),
    ]
    return uploads[::-1] + uploads[:4]


def source_entries() -> list[tuple]:
    files = [
        (label, f"{i}.jpg", False, 100 + i, at(days=20 * (i % 3)))
        for label_index, label in enumerate(LABELS)
        for i in range(40 if label_index == 0 else label_index)
    ]
    return files + [
        ("Plum", "extra", True, None, at()),
        ("Plum", "folder.jpg", True, 4096, at()),
        ("Plum/extra", "a.jpg", False, 5, at(hours=1)),
        ("Plum/_trash", "a.jpg", False, 5, at()),
        ("Plum", ".hidden.jpg", False, 7, at()),
        ("Plum", "empty.jpg", False, 0, at(hours=1)),
        ("Plum", "huge.JPG", False, 2**40, datetime(1969, 12, 31, 23, 59, 59, 5, UTC)),
        ("Plum", "unreadable.jpg", False, None, None),
        ("Plum", "no size.jpg", False, None, at()),
        ("Plum", "no time.jpg", False, 9, None),
        ("_Hidden", "a.jpg", False, 9, at()),
        ("Unknown", "a.jpg", False, 9, at()),
        ("", "stray.jpg", False, 9, at()),
    ]


def bucket_writes() -> list[tuple]:
    writes = [
        (
            f"train/{label}/{i}.jpg",
            100 + i,
            at(days=20, minutes=7 * i),
            timedelta(seconds=1),
        )
        for label in LABELS
        for i in range(5)
    ]
    late_delay = timedelta(hours=1, microseconds=1)
    no_delay = timedelta()
    writes += [
        ("train/Plum/0.jpg", 1, at(days=20), late_delay),
        ("train/Plum/1.jpg", None, at(days=90), timedelta(hours=1)),
        ("train/Plum/3.jpg", 1, at(), timedelta(days=9)),
        ("train/Plum/extra/a.jpg", 5, at(hours=1), no_delay),
        ("train/Plum/.hidden.jpg", 7, at(), no_delay),
        ("train/Plum/", 0, at(), no_delay),
        ("train/stray.jpg", 9, at(seconds=-1), no_delay),
        ("test/Plum/a.jpg", 3, at(), no_delay),
        ("test/Plum/b.jpg", 3, at(minutes=30), late_delay),
        ("test/Plum/c.jpg", None, at(minutes=60), no_delay),
        ("test/Plum/d.jpg", 3, at(minutes=90, microseconds=1), no_delay),
        ("results//part-0", 2**40, at(), no_delay),
        ("/rooted.jpg", None, at(), no_delay),
        ("bare.jpg", 4, at(), no_delay),
    ]
    events = [
        (write_id, key, size, mtime, mtime + delay)
        for write_id, (key, size, mtime, delay) in enumerate(writes)
    ]
    return events[::-1] + events[::5]


def decoded_images() -> list[tuple]:
    def make_row(name: str, pixels: np.ndarray) -> tuple:
        return f"file:///data/train/{name}", *pixels.shape, None, pixels.tobytes()

    step_edge = (
        np.repeat(np.array([0, 255], np.uint8), 15).reshape(1, 10, 3).repeat(4, axis=0)
    )
    return [
        make_row("Plum/0.jpg", random_image(1, 100, 100)),
        make_row("Plum/1.jpg", random_image(2, 224, 224)),
        make_row("Plum/no%20size.jpg", random_image(3, 300, 17, 4)),
        make_row("Plum%20/0.jpg", random_image(4, 5, 700, 1)),
        make_row("Red+Gold/0.jpg", random_image(5, 1, 1)),
        make_row("Late%2520Pear/0.jpg", np.full((3, 4, 3), (10, 100, 200), np.uint8)),
        make_row("Dor%C3%A9e/0.jpg", step_edge),
        make_row("Dore%CC%81e/gone.jpg", random_image(6, 224, 50)),
        make_row("100% Wild/0.jpg", random_image(7)),
        make_row("Plum/%-1.jpg", random_image(7)),
        make_row("stray.jpg", random_image(8)),
        ("no-folder", 1, 1, 1, 0, b"\x05"),
        ("file:///data/train/Plum/extra", -1, -1, -1, -1, b""),
        ("file:///data/train/Plum/2.jpg", None, None, None, None, None),
        ("file:///data/train/Plum/3.jpg", 2, 2, 3, 16, b"short"),
        ("file:///data/train/Plum/4.jpg", 1, 1, 2, 8, b"ga"),
        ("file:///data/train/Plum/5.jpg", 2**31 - 1, 2**31 - 1, 4, 24, b"four"),
        ("file:///data/train/Plum/6.jpg", 0, 0, 3, 16, b""),
    ]


def feature_vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    labels = [*LABELS, "", "two\r\nlines", None]
    centroids = rng.random((len(labels), WIDTH)) / 4
    rows = []
    for i in range(210):
        # Skew the data by assigning every third row to the first label.
        label_index = 0 if i % 3 == 0 else rng.integers(len(labels))
        features = (
            centroids[label_index]
            + rng.normal(size=WIDTH) * np.linspace(0.05, 1, WIDTH)
        ).clip(0, 6)
        features[:2], features[3] = (0, 0.1), 6 - features[-1]
        folder = "test" if i % 4 == 0 else "train"
        path = f"s3://photos.invalid/{folder}/{labels[label_index]}/{i}.jpg"
        rows.append((path, labels[label_index], features))
    duplicate_vector = rows[1][2]
    ones = [1.0] * (WIDTH - 1)
    return rows + [
        ("s3a://photos.invalid/train/Twin/b.jpg", "Twin", duplicate_vector),
        ("s3a://photos.invalid/train/Twin/a.jpg", "Twin", duplicate_vector),
        ("s3a://photos.invalid/train/Twin/c.jpg", "Triplet", duplicate_vector),
        ("s3a://photos.invalid/test/Unseen/a.jpg", "Unseen", duplicate_vector),
        ("bare.jpg", None, [0.0] * WIDTH),
        ("s3a://photos.invalid/train/Plum/0.jpg", "Plum", None),
        ("s3a://photos.invalid/train/Plum/3.jpg", "plum", []),
        ("s3a://photos.invalid/train/Plum/short.jpg", "Plum", [np.nan, None]),
        ("s3a://photos.invalid/train/Plum/gap.jpg", "Plum", [None, np.nan, *ones[1:]]),
        ("s3a://photos.invalid/test/Plum/nan.jpg", "Plum", [*ones, np.nan]),
        ("a/high.jpg", "Plum", [np.inf, *ones]),
        ("a/low.jpg", None, [*ones, -np.inf]),
    ]


def model_layers() -> list[tuple]:
    rng = np.random.default_rng(3)

    def init_params(shape: list[int]) -> tuple:
        scale = 3 / np.sqrt(np.prod(shape[:-1]))
        return (
            shape,
            rng.normal(0, scale, np.prod(shape)),
            rng.normal(0, 0.1, shape[-1]),
        )

    return [
        (5, "head", "dense", 1, "softmax", *init_params([WIDTH, 1000])),
        (1, "stem", "conv", 8, "relu6", *init_params([8, 8, 3, 16])),
        (4, "pool", "mean", 1, "none", [], [], []),
        (2, "block", "conv", 4, "relu6", *init_params([4, 4, 16, 32])),
        (3, "expand", "conv", 1, "relu6", *init_params([1, 1, 32, WIDTH])),
    ]
