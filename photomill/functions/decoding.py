"""Java UDF that decodes a binary image column in the executor JVMs.

Spark's image data source decodes only files that it lists itself. Uploads, stored tables and
streams hold their photos in a column, so ``DecodeImage.java`` passes that column to the same JVM
readers. No additional imaging library is required.
"""

import weakref

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from photomill.functions.java import read_java_source, register_java_function

FUNCTION_NAME = "decode_image"
IMAGE_FIELDS = "height int, width int, n_channels int, mode int, data binary"

_sessions_with_decoder: weakref.WeakSet[SparkSession] = weakref.WeakSet()


def decode_image(spark: SparkSession, content: Column | str) -> Column:
    """Decode image bytes into a struct of `IMAGE_FIELDS`.

    The format is detected from the content. If it is not recognised, the numeric fields are -1.
    """
    register_decoder(spark)
    return call_function(FUNCTION_NAME, content)


def register_decoder(spark: SparkSession) -> None:
    """Make ``decode_image(content)`` available to the session's SQL."""
    if spark in _sessions_with_decoder:
        return
    register_java_function(
        spark, FUNCTION_NAME, *read_java_source("DecodeImage"), IMAGE_FIELDS
    )
    _sessions_with_decoder.add(spark)
