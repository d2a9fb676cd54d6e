"""Tests for report queries on a small dataset with hand-computed expected rows.

All names and values are synthetic.
"""

from datetime import date
from hashlib import sha256

import pytest

from photomill.cli import get_named_queries
from tests.support import handmade
from tests.support.compare import assert_same_rows
from tests.support.handmade import WIDTH, at, file, upload

NAN = float("nan")
BUCKET = "s3://photos.invalid/"
SOURCE_ROOT = "file:///data/train/"


def vector(x: float, y: float = 0.0) -> list[float]:
    return [x, y] + [0.0] * (WIDTH - 2)


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


VALID_ROWS = [
    (BUCKET + "train/Fig/1.jpg", "Fig", vector(0.0)),
    (BUCKET + "train/Fig/2.jpg", "Fig", vector(2.0)),
    (BUCKET + "train/Plum/1.jpg", "Plum", vector(6.0)),
    (BUCKET + "test/Fig/1.jpg", "Fig", vector(1.0, 5.0)),
    (BUCKET + "test/Plum/1.jpg", "Fig", vector(6.0)),
]
INVALID_ROWS = [
    (BUCKET + "train/Plum/2.jpg", None, None),
    ("a/short.jpg", "a", [1.0]),
    ("a/nan.jpg", "a", vector(NAN)),
]

INPUT_TABLES = {
    "image_files": [
        file("corpus/Fig/1.jpg", b"1"),
        file("corpus/Fig/2.jpg", b"22"),
        file("corpus/Fig/ripe/3.jpg", b"333"),
        file("corpus/Fig/4.JPG", b"4444"),
        file("corpus/_old/5.jpg", b""),
        file("corpus/notes", b""),
    ],
    "image_uploads": [
        upload(1, "corpus/Fig/1.jpg", b"new", seconds=9),
        upload(1, "corpus/Fig/1.jpg", b"new", seconds=9),
        upload(2, "corpus/Fig/2.jpg", b"xx"),
        upload(3, "corpus/Fig/2.jpg", b"old", seconds=-9),
        upload(4, "corpus/Fig/6.jpg", None),
    ],
    "class_folders": [("Fig", None), ("Plum", None), ("Empty", None)],
    "source_entries": [
        ("Fig", "1.jpg", False, 10, at()),
        ("Fig", "2.jpg", False, 20, at()),
        ("Fig", "a+b c.txt", False, 30, at(hours=1)),
        ("Fig", "ripe", True, None, at()),
        ("Fig/ripe", "3.jpg", False, 40, at()),
        ("Plum", "1.jpg", False, 50, at(hours=1)),
    ],
    "bucket_writes": [
        (1, "train/Fig/1.jpg", 99, at(), at()),
        (2, "train/Fig/1.jpg", 10, at(), at()),
        (3, "train/Fig/2.jpg", None, at(), at()),
        (4, "train/Plum/1.jpg", 50, at(), at()),
        (5, "train/Plum/2.jpg", 7, at(days=1), at(days=1)),
        (6, "test/Fig/9.jpg", 3, at(), at()),
    ],
    "decoded_images": [
        (SOURCE_ROOT + "Fig/a+b%20c.txt", 1, 2, 1, 0, b"ab"),
        (SOURCE_ROOT + "Fig/ripe", 1, 2, 1, 0, b"a"),
        (SOURCE_ROOT + "100%/1.jpg", None, None, None, None, None),
    ],
    "feature_vectors": VALID_ROWS + INVALID_ROWS,
    "query_photos": [(1, None, vector(9.0, 4.0)), (2, None, None)],
}

EXPECTED_OUTPUTS = {
    "skipped_file_report": [
        ("taken", "jpg", 3, 6),
        ("other_ending", "JPG", 1, 4),
        ("hidden", "jpg", 1, 0),
        ("empty", "", 1, 0),
    ],
    "label_from_path": [
        ("corpus/Fig/1.jpg", "Fig", 2, True),
        ("corpus/Fig/2.jpg", "Fig", 2, True),
        ("corpus/Fig/ripe/3.jpg", "ripe", 3, False),
    ],
    "corpus_label_counts": [("Fig", 2, 3, 3, 1.5), ("ripe", 1, 3, 3, 1.5)],
    "incremental_ingest": [
        ("corpus/Fig/1.jpg", at(), 1, digest(b"1"), 1, False),
        ("corpus/Fig/1.jpg", at(seconds=9), 3, digest(b"new"), 2, True),
        ("corpus/Fig/2.jpg", at(), 2, digest(b"22"), 1, True),
        ("corpus/Fig/2.jpg", at(seconds=-9), 3, digest(b"old"), 2, False),
        ("corpus/Fig/ripe/3.jpg", at(), 3, digest(b"333"), 1, True),
        ("corpus/Fig/4.JPG", at(), 4, digest(b"4444"), 1, True),
        ("corpus/_old/5.jpg", at(), 0, digest(b""), 1, True),
        ("corpus/notes", at(), 0, digest(b""), 1, True),
    ],
    "class_balance_report": [("Fig", 4, 1.67), ("Plum", 1, 1.67), ("Empty", 0, 1.67)],
    "class_count_gaps": [
        ("Fig", 4, 2, 1, 1, 1),
        ("Plum", 1, 1, 0, 0, 0),
        ("Empty", 0, 0, 0, 0, 0),
    ],
    "class_growth": [
        ("Fig", date(2024, 1, 1), 2, 30, 2, 1.0),
        ("Fig", date(2024, 2, 1), 1, 30, 3, 0.5),
        ("Plum", date(2024, 2, 1), 1, 50, 1, 0.5),
    ],
    "sync_manifest": [
        ("train/Fig/2.jpg", 20, "size"),
        ("train/Fig/a+b c.txt", 30, "new"),
        ("train/Fig/ripe/3.jpg", 40, "new"),
        ("train/Plum/1.jpg", 50, "newer"),
    ],
    "bucket_inventory": [
        ("", 5, 70, 1, at(days=1)),
        ("train/", 4, 67, 1, at(days=1)),
        ("train/Fig/", 2, 10, 1, at()),
        ("train/Plum/", 2, 57, 0, at(days=1)),
        ("test/", 1, 3, 0, at()),
        ("test/Fig/", 1, 3, 0, at()),
    ],
    "feature_coverage": [
        ("train/Fig", 2, 2, 0, 0, 0),
        ("train/Plum", 2, 1, 1, 0, 0),
        ("test/Fig", 1, 0, 0, 1, 1),
        ("test/Plum", 0, 0, 0, 0, 1),
        ("a", 0, 0, 0, 0, 2),
    ],
    "image_shape_profile": [(1, 2, 1, 2, 1, 3), (None, None, None, 1, 0, 0)],
    "match_origins_to_listing": [
        (
            SOURCE_ROOT + "Fig/a+b%20c.txt",
            "file:/data/train/Fig/a+b c.txt",
            "Fig",
            True,
            30,
        ),
        (SOURCE_ROOT + "Fig/ripe", "file:/data/train/Fig/ripe", "Fig", False, None),
        (SOURCE_ROOT + "100%/1.jpg", None, None, False, None),
    ],
    "validate_feature_table": [(8, 3, 1, WIDTH, 1, 1, 1, 5, 1, False)],
    "preview_features": [
        ("a/nan.jpg", "a", WIDTH, vector(NAN)[:5]),
        ("a/short.jpg", "a", 1, [1.0]),
        (BUCKET + "test/Fig/1.jpg", "Fig", WIDTH, [1.0, 5.0, 0.0, 0.0, 0.0]),
        (BUCKET + "test/Plum/1.jpg", "Fig", WIDTH, [6.0, 0.0, 0.0, 0.0, 0.0]),
        (BUCKET + "train/Fig/1.jpg", "Fig", WIDTH, [0.0] * 5),
    ],
    "label_mismatches": [
        (BUCKET + "test/Plum/1.jpg", "Fig", "Plum", "different"),
        (BUCKET + "train/Plum/2.jpg", None, "Plum", "missing"),
    ],
    "quarantine_bad_vectors": [
        (BUCKET + "train/Plum/2.jpg", None, "null", None),
        ("a/short.jpg", "a", "wrong_length", 1),
        ("a/nan.jpg", "a", "not_finite", WIDTH),
    ],
    "overwrite_feature_table": VALID_ROWS,
    "legacy_layout_export": VALID_ROWS + INVALID_ROWS,
    "vector_form_roundtrip": [(*row, row[2]) for row in VALID_ROWS],
    "feature_position_stats": [
        (1, 3.0, 8.0, 0.0, 6.0, 0.2),
        (2, 1.0, 5.0, 0.0, 5.0, 0.8),
        *((position, 0.0, 0.0, 0.0, 0.0, 1.0) for position in range(3, WIDTH + 1)),
    ],
    "label_centroids": [
        ("Fig", 4, vector(2.25, 1.25), ((20.75 + 18.75) / 4) ** 0.5),
        ("Plum", 1, vector(6.0), 0.0),
    ],
    "nearest_centroid_classify": [
        (BUCKET + "test/Fig/1.jpg", "Fig", "Fig", 5.0),
        (BUCKET + "test/Plum/1.jpg", "Fig", "Plum", 0.0),
    ],
    "classification_report": [
        ("Fig", 2, 1, 1, 1.0, 0.5, "Plum"),
        ("Plum", 0, 1, 0, 0.0, None, None),
    ],
    "classify_query_photos": [(1, "Fig", 4, 5.0), (2, None, None, None)],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return handmade.write_tables(tmp_path_factory.mktemp("small"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_query_matches_hand_computed_output(spark, small_dir, name):
    result = get_named_queries()[name](spark, small_dir)
    expected = [
        dict(zip(result.columns, row, strict=True)) for row in EXPECTED_OUTPUTS[name]
    ]
    assert_same_rows(result, expected)
