"""Convert directories of labelled photos into compact feature tables with Spark.

``functions`` contains column expressions, ``sources`` readers and writers, ``operators`` DataFrame
transformations, ``plans`` end-to-end batch jobs, ``streaming`` their streaming equivalents, and
``queries`` predefined reports over a directory of tables.
"""

__version__ = "0.1.0"
