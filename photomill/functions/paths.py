"""Column expressions for "/"-separated paths. None trims, folds case or normalises Unicode."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    contains,
    endswith,
    instr,
    left,
    length,
    lit,
    nullif,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    try_url_decode,
    when,
)

from photomill.defaults import HOLDOUT_PATH_MARKER, PHOTO_EXTENSION

# One or more file extensions.
Extensions = str | Sequence[str]


def parent_label(path: Column | str = "path") -> Column:
    """Return the parent folder name, which is the class label, or null if there is no folder."""
    return try_element_at(split(path, "/"), lit(-2))


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def folder_prefix(path: Column | str) -> Column:
    """Return the path up to and including the last slash, or an empty string if there is none."""
    return left(path, length(path) - length(file_name(path)))


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last slash, or an empty string if there is none."""
    return left(path, length(path) - length(file_name(path)) - 1)


def top_folder(path: Column | str) -> Column:
    """Return the path before the first slash, or an empty string if there is none."""
    return left(path, instr(path, "/") - 1)


def ancestor_prefixes(path: Column | str) -> Column:
    """Return an array of the empty prefix and every path prefix that ends in a slash."""
    return transform(
        split(path, "/"),
        lambda _, level: when(level == 0, "").otherwise(
            concat(array_join(F.slice(split(path, "/"), 1, level), "/"), lit("/"))
        ),
    )


def depth(path: Column | str) -> Column:
    """Return the number of slashes in the path."""
    return size(split(path, "/")) - 1


def extension(path: Column | str) -> Column:
    """Return the file extension after the last dot, or an empty string if there is none."""
    name = file_name(path)
    return when(name.contains("."), substring_index(name, ".", -1)).otherwise("")


def entry_path(root: str | None = None) -> Column:
    """Build the path of a listing row, prefixed with `root` if given.

    The ``folder`` column is empty for entries directly under the root.
    """
    return concat_ws("/", lit(root), nullif("folder", lit("")), "entry_name")


def is_hidden(path: Column | str) -> Column:
    """Check whether any segment starts with a dot or an underscore. File scans skip such paths."""
    return regexp_like(path, lit("(^|/)[._]"))


def is_photo(
    path: Column | str = "path",
    length_col: str = "length",
    ending: Extensions = PHOTO_EXTENSION,
) -> Column:
    """Check whether a file should be featurized: not hidden, non-empty, exact extension match."""
    extensions = [ending] if isinstance(ending, str) else ending
    has_extension = reduce(
        operator.or_, (endswith(path, lit(ext)) for ext in extensions)
    )
    return has_extension & (col(length_col) > 0) & ~is_hidden(path)


def is_held_out(path: Column | str = "path", mark: str = HOLDOUT_PATH_MARKER) -> Column:
    """Check whether a photo is in the holdout set, which is reserved for model evaluation."""
    return contains(path, lit(mark))


def decode_origin_uri(origin: Column | str = "origin") -> Column:
    """Convert a decoded image's percent-encoded URI to the path format used by file scans.

    Plus signs are preserved. The result is null if the URI contains an invalid percent escape.
    """
    decoded = try_url_decode(replace(origin, lit("+"), lit("%2B")))
    is_malformed = regexp_like(origin, lit("%(?![0-9A-Fa-f]{2})"))
    return when(~is_malformed, regexp_replace(decoded, "^file:///", "file:/"))


def object_key(uri: Column | str) -> Column:
    """Strip the scheme and bucket from a URI. Other values are treated as keys and left as is."""
    return regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/", "")
