"""strata: a landing -> bronze -> silver -> gold sales pipeline on Apache Spark.

The package is organised by what each module does:

* ``functions``  column expressions (parsing, calendar parts, exact sums, names)
* ``sources``    readers and writers for delimited landing files, Parquet layers and tables
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, lookups, keys,
                 ranking, quality rules, profiling)
* ``plans``      the sales model assembled from the operators: cleaning paths, the two
                 star schemas, business reports and the layer jobs
* ``streaming``  incremental pickup of landed files with Structured Streaming
"""

__version__ = "0.1.0"
