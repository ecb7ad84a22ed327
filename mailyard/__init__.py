"""Mail-driven report ingestion and campaign reporting on Apache Spark.

Two families of jobs live here:

* **Ingestion** (``mailyard.plans.ingest``): a table of feeds says which
  mails carry which reports.  The jobs parse whole mailboxes on the
  executors, pick out CSV, workbook and ZIP reports that are attached or
  linked, skip files a feed's ledger already lists, select and rename the
  feed's columns, stamp each row with the mail's send time and land the
  result in per-feed tables, in batch or with Structured Streaming.
* **Reporting** (``mailyard.operators.reports``): long daily e-mail, push
  and SMS campaign statistics become wide daily reports with per-campaign
  cells, row totals and spend, exported as CSV and written as tables.

Every public function takes and returns Spark DataFrames or Columns; paths
and settings are arguments.
"""

import sys

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions that run in Python workers (MIME walk, decoders) are pickled
    # with their code, so executors need only PySpark, pandas and PyArrow,
    # not an installed copy of this package.
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
