"""Stock-and-flow analytics for land-cover data, built on Spark DataFrames.

A *stock* is how many hectares of a land class a municipality holds in a year;
a *flow* is how many hectares moved from one class to another during a period.
The package loads the raw sheets and exported flow files, models them as a
validated star schema (two dimensions, two facts) and answers growth, origin,
share, ranking and peer-group questions over it.

Layout:

* ``sources``    readers for the raw inputs and the versioned table store
* ``functions``  column expressions shared by the operators
* ``operators``  DataFrame-to-DataFrame building blocks (reshape, model,
                 analyses, result shaping, quality checks, distributed ranking)
* ``plans``      composed jobs taking ``(spark, input_dir)``
* ``streaming``  continuous ingestion of flow export files
"""

from landflow.config import Params

__all__ = ["Params"]
