"""Tests comparing path expressions with Python string operations on all short edge-case paths."""

from itertools import product

from photomill.functions import paths
from photomill.functions.reporting import rounded_mean


def test_path_expressions_match_string_operations(spark):
    input_paths = [
        "".join(chars) for n in range(6) for chars in product("a/._\n", repeat=n)
    ]
    result = spark.createDataFrame(
        [(path,) for path in input_paths], "path string"
    ).select(
        "path",
        paths.parent_label("path"),
        paths.parent_folder("path"),
        paths.top_folder("path"),
        paths.depth("path"),
        paths.extension("path"),
        paths.is_hidden("path"),
        paths.ancestor_prefixes("path"),
    )
    for path, *actual in result.collect():
        parts = path.split("/")
        assert actual == [
            parts[-2] if len(parts) > 1 else None,
            "/".join(parts[:-1]),
            parts[0] if len(parts) > 1 else "",
            len(parts) - 1,
            parts[-1].rpartition(".")[2] if "." in parts[-1] else "",
            any(part[:1] in (".", "_") for part in parts),
            [
                path[:end]
                for end in range(len(path) + 1)
                if end == 0 or path[end - 1] == "/"
            ],
        ], path


def test_origin_uri_is_decoded_once_and_preserves_plus_signs(spark):
    expected = {
        "file:///a%20b/c+d.jpg": "file:/a b/c+d.jpg",
        "file:///%2520/%2b%E6%9E%9C": "file:/%20/+\N{CJK UNIFIED IDEOGRAPH-679C}",
        "s3a://bucket/file:///x": "s3a://bucket/file:///x",
        "file:///100%": None,
        "file:///%+1": None,
        "file:///%4g": None,
    }
    origins_df = spark.createDataFrame(
        [(origin,) for origin in expected], "origin string"
    )
    assert (
        dict(origins_df.select("origin", paths.decode_origin_uri()).collect())
        == expected
    )


def test_object_key_strips_only_leading_scheme_and_bucket(spark):
    expected = {
        "s3a://b/x/y": "x/y",
        "gs://b//y": "/y",
        "x/s3://b/y": "x/s3://b/y",
        "s3://b": "s3://b",
    }
    uris_df = spark.createDataFrame([(uri,) for uri in expected], "uri string")
    assert dict(uris_df.select("uri", paths.object_key("uri")).collect()) == expected


def test_rounded_mean_rounds_half_up(spark):
    counts_df = spark.createDataFrame([(2,)] + [(1,)] * 199, "n bigint")
    assert counts_df.agg(rounded_mean("n")).first()[0] == 1.01
    assert counts_df.limit(0).agg(rounded_mean("n")).first()[0] is None
