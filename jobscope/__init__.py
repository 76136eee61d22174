"""jobscope: audit a corpus of ETL job definitions with Apache Spark.

Start from ``jobscope.plans.queries`` (every query takes ``(spark, data_dir)``)
or build your own plans from ``sources``, ``functions`` and ``operators``.
"""

__version__ = "0.1.0"
