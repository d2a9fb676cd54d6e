"""Command-line interface. Master, memory and storage settings come from ``spark-submit``."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from photomill import defaults, queries
from photomill.cluster import use_scan_settings
from photomill.functions.preprocessing import PRESETS
from photomill.operators import class_balance, feature_table
from photomill.operators.networks import Network
from photomill.operators.pca import PcaModel, project
from photomill.plans.featurize import TreeOptions, featurize_tree, trial_run
from photomill.plans.ingest import PhotoStore
from photomill.plans.reduce import ReduceResult, featurize_and_reduce, reduce_features
from photomill.plans.refresh import refresh_outputs
from photomill.plans.resume import ResumableRun
from photomill.plans.upsert import FeatureStore
from photomill.queries.inputs import Query
from photomill.sources.listing import class_folders, list_tree
from photomill.sources.models import open_network
from photomill.sources.sinks import write_parquet
from photomill.sources.tables import read_features
from photomill.sources.tree import scan_tree

# A command handler returns its exit status; None means success.
Command = Callable[[SparkSession, Namespace], int | None]

_ARGUMENTS = {
    "images": {"help": "URI of a tree of <label>/<name>.jpg"},
    "uploads": {"help": "URI of a synced tree, or of a .parquet table of uploads"},
    "features": {"help": "URI of the feature table"},
    "result": {"help": "URI of the reduced table; its CSV copy goes to <result>_csv"},
    "pca": {"help": "URI of components stored with --save-pca"},
    "store": {"help": "URI of the store, which is created if need be"},
    "data_dir": {"help": "URI of the folder of tables"},
    "--model": {
        "required": True,
        "help": "URI of an .onnx file or of a table of layers, or keras:<application>",
    },
    "--layer": {
        "help": "the layer that gives the features (default: the one before the last)"
    },
    "--preprocessing": {
        "choices": PRESETS,
        "help": "how the model wants its pixels (default: as saved with the model)",
    },
    "--components": {
        "type": int,
        "default": defaults.N_COMPONENTS,
        "help": "components to keep",
    },
    "--width": {
        "type": int,
        "default": defaults.FEATURE_DIM,
        "help": "values per vector",
    },
    "--ending": {
        "nargs": "+",
        "default": defaults.PHOTO_EXTENSION,
        "help": "endings of the photos",
    },
    "--partitions": {"type": int, "help": "shuffle the photos into this many tasks"},
    "--batch-size": {
        "type": int,
        "default": defaults.BATCH_SIZE,
        "help": "photos per prediction",
    },
    "--inventory": {
        "help": "URI of a stored listing of the tree (default: list it now)"
    },
    "--compact": {
        "action": "store_true",
        "help": "store features only once, as for a wide layer",
    },
    "--full-paths": {
        "action": "store_true",
        "help": "store whole URIs, not relative paths",
    },
    "--save-pca": {"help": "URI of a new folder for the fitted components"},
    "--size": {
        "type": int,
        "default": defaults.TRIAL_SAMPLE_SIZE,
        "help": "photos to try",
    },
    "--chunks": {
        "type": int,
        "default": defaults.N_CHUNKS,
        "help": "commits for what is left",
    },
    "--output": {
        "help": "URI of a new Parquet table for the result (default: print it)"
    },
}

_PHOTO_OPTIONS = "--model --layer --preprocessing --ending --partitions --batch-size"
_TREE_OPTIONS = f"{_PHOTO_OPTIONS} --inventory --full-paths"
_MAX_SHOW_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("photomill").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    with use_scan_settings(spark):
        return args.command(spark, args) or 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="photomill", description="Labelled photos to compact features."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    add_command(
        "run",
        _run,
        f"images features result {_TREE_OPTIONS} --components --compact --save-pca",
    )
    add_command("featurize", _featurize, f"images features {_TREE_OPTIONS}")
    add_command("reduce", _reduce, "features result --components --width --save-pca")
    add_command("project", _project, "features pca --output")
    add_command("validate", _validate, "features --width")
    add_command("class-balance", _class_balance, "images --output")
    add_command("trial", _trial, f"images features {_PHOTO_OPTIONS} --size")
    add_command("resume", _resume, f"images store {_PHOTO_OPTIONS} --chunks")
    add_command("ingest", _ingest, "images store")
    add_command("upsert", _upsert, f"images store {_PHOTO_OPTIONS}")
    add_command(
        "refresh",
        _refresh,
        f"images uploads store {_PHOTO_OPTIONS} --components --chunks",
    )
    query_parser = add_command("query", _query, "data_dir --output")
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="see below"
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in get_named_queries().items()
    )
    return parser


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = sorted(
        {info.name for info in pkgutil.iter_modules(queries.__path__)} - {"inputs"}
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, args: Namespace) -> None:
    """Featurize a directory tree of photos and reduce the features with PCA."""
    job_args = (
        args.images,
        args.features,
        args.result,
        _load_network(spark, args),
        _build_tree_options(args),
    )
    featurized, reduced = featurize_and_reduce(
        spark, *job_args, k=args.components, compact=args.compact
    )
    print(
        f"Photos: {featurized.n_files}, of which undecodable: {featurized.n_undecodable}"
    )
    _report_result(spark, reduced, args)


def _featurize(spark: SparkSession, args: Namespace) -> None:
    """Write one feature vector for each photo in a directory tree."""
    network = _load_network(spark, args)
    result = featurize_tree(
        spark, args.images, args.features, network, _build_tree_options(args)
    )
    print(f"Photos: {result.n_files}, of which undecodable: {result.n_undecodable}")
    feature_table.preview(result.features).show(truncate=False)


def _reduce(spark: SparkSession, args: Namespace) -> None:
    """Reduce a stored feature table with PCA and write the result as Parquet and CSV."""
    uris = args.features, args.result
    _report_result(
        spark, reduce_features(spark, *uris, k=args.components, width=args.width), args
    )


def _project(spark: SparkSession, args: Namespace) -> None:
    """Project the valid rows of a feature table onto saved principal components."""
    model = PcaModel.load(spark, args.pca)
    valid_df = feature_table.filter_valid_vectors(
        read_features(spark, args.features), len(model.mean)
    )
    _write_or_show(project(valid_df, model).drop("features"), args)


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Validate an entire feature table. Exit with status 1 unless all vectors are valid."""
    report = feature_table.validate(
        read_features(spark, args.features), args.width
    ).first()
    for name, value in report.asDict().items():
        print(f"{name}: {value}")
    return 0 if report.passed else 1


def _class_balance(spark: SparkSession, args: Namespace) -> None:
    """Count the entries in each class folder and compare the counts with the mean."""
    entries_df = list_tree(spark, args.images)
    _write_or_show(
        class_balance.entries_per_class(entries_df, class_folders(entries_df)).sort(
            "label"
        ),
        args,
    )


def _trial(spark: SparkSession, args: Namespace) -> None:
    """Featurize a deterministic sample of the photos in a directory tree."""
    files_df = scan_tree(spark, args.images)
    trial_df = trial_run(
        files_df,
        args.features,
        _load_network(spark, args),
        args.size,
        _build_tree_options(args),
    )
    trial_df.groupBy("decoded").count().show()


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Featurize a directory tree in chunks, resuming where the previous run stopped."""
    network = _load_network(spark, args)
    files_df = scan_tree(spark, args.images)
    run = ResumableRun(spark, args.store)
    run.attempt(files_df, network, args.chunks, options=_build_tree_options(args))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append new and changed files from a directory tree to a photo store."""
    PhotoStore(spark, args.store).ingest(scan_tree(spark, args.images))


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Featurize new and changed photos and upsert them into a feature store."""
    files_df = scan_tree(spark, args.images)
    FeatureStore(spark, args.store).merge(
        files_df, _load_network(spark, args), _build_tree_options(args)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh features, components, and Parquet and CSV outputs, featurizing incrementally."""
    job_args = (
        args.images,
        args.uploads,
        args.store,
        _load_network(spark, args),
        _build_tree_options(args),
    )
    corpus = refresh_outputs(spark, *job_args, k=args.components, n_chunks=args.chunks)
    print(f"Current outputs: {corpus.current_edition()}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables."""
    _write_or_show(get_named_queries()[args.name](spark, args.data_dir), args)


def _load_network(spark: SparkSession, args: Namespace) -> Network:
    return open_network(spark, args.model, args.layer, PRESETS.get(args.preprocessing))


def _build_tree_options(args: Namespace) -> TreeOptions:
    field_names = {field.name for field in fields(TreeOptions)}
    return TreeOptions(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def _report_result(spark: SparkSession, result: ReduceResult, args: Namespace) -> None:
    if args.save_pca:
        result.model.save(spark, args.save_pca)
    print(f"Variance kept: {result.model.kept_variance:.6f}")
    result.table.show(5)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_parquet(df, args.output)
    else:
        df.show(_MAX_SHOW_ROWS, truncate=60)
