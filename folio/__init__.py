"""folio: Spark-native preparation and learning jobs for book ratings and reviews.

The package turns rating exports, review exports, stored per-user histories and
numeric point tables into model-ready tables and trained models, using Spark SQL,
MLlib and Structured Streaming.

Layout:

* ``folio.sources``    typed readers with quarantine, interchange writers, data generators
* ``folio.functions``  column-expression building blocks (hashed uniforms, Porter stems, ...)
* ``folio.operators``  DataFrame -> DataFrame operators (histories, features, models, ...)
* ``folio.plans``      end-to-end jobs that take a data folder (and output folders)
* ``folio.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
