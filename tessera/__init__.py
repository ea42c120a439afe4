"""tessera: machine-learning data jobs expressed as Spark DataFrame plans.

The package turns raw delimited lines, text corpora, image files and event
feeds into features, vocabularies, models and reports.  Every job is a
function of a SparkSession and DataFrames (or a folder of Parquet tables)
that returns a DataFrame, so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``sources``    table loading, raw-line parsers with quarantine, image decoding
* ``functions``  column expressions: vector algebra, tokenisers
* ``operators``  reusable steps: features, metrics, training loops, ranking
* ``plans``      the registered jobs, grouped by domain
* ``streaming``  Structured Streaming landing, stateful totals, online models
"""

__all__ = ["session"]
