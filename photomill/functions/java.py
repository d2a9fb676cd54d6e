"""Java functions for the few operations that require JVM libraries.

They are compiled on first use by Janino, which is part of Spark, so a cluster needs neither a JDK
nor a prebuilt jar.
"""

import weakref
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from photomill.cluster import get_or_build_archive

_compiled_class_cache: weakref.WeakKeyDictionary[SparkSession, dict] = (
    weakref.WeakKeyDictionary()
)


def read_java_source(name: str) -> tuple[str, str]:
    """Return the fully qualified class name and source code of a Java file in this package."""
    return (
        f"photomill.{name}",
        resources.files(__package__).joinpath(f"{name}.java").read_text(),
    )


def new_java_object(spark: SparkSession, class_name: str, source: str) -> JavaObject:
    """Instantiate a Java class, compiling and shipping it to the executors once per session."""
    session_cache = _compiled_class_cache.setdefault(spark, {})
    if class_name not in session_cache:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(source)

        def get_class_files() -> dict[str, bytes]:
            bytecodes = compiler.getBytecodes().items()
            return {
                f"{name.replace('.', '/')}.class": bytes(code)
                for name, code in bytecodes
            }

        spark.sql(
            f"ADD JAR '{get_or_build_archive(f'{class_name}.jar', get_class_files).as_uri()}'"
        )
        session_cache[class_name] = compiler.getClassLoader().loadClass(class_name)
    return session_cache[class_name].newInstance()


def register_java_function(
    spark: SparkSession, name: str, class_name: str, source: str, return_type: str
) -> None:
    """Register a class that implements ``UDF1`` as a SQL function in the session."""
    # Register an instance: registerJavaFunction needs generic signatures, which Janino omits.
    data_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type)
    spark._jsparkSession.udf().register(
        name, new_java_object(spark, class_name, source), data_type
    )
