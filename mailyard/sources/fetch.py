"""Fetching linked report files.

Links found in mail are fetched once per distinct URL.  Two fetchers
share one result shape (``url, status, content, error``):

* ``fetch_from_table`` looks each URL up in a table of recorded answers
  (``url, status, content_type, content``) -- an equi-join that Spark
  plans as a broadcast or a sort-merge join by size;
* ``fetch_http`` opens each URL from the executors with a caller-given
  opener, a bounded number at a time per task.

Only ``https`` links are opened; bodies over ``max_bytes`` are refused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

MAX_BYTES = 64 * 1024 * 1024


def fetch_from_table(links: DataFrame, answers: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Answer each distinct link from a table of recorded responses.

    ``error`` is NULL on success, else ``scheme`` (not https), ``absent``
    (no answer), ``status <n>`` or ``size``.  ``content`` is set only on
    success.
    """
    a = answers.select("url", "status", F.col("content").alias("_body"))
    j = links.join(a, "url", "left")
    https = F.lower(F.col("url")).startswith("https:")
    error = (
        F.when(~https, F.lit("scheme"))
        .when(F.col("status").isNull(), F.lit("absent"))
        .when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.coalesce(F.octet_length("_body"), F.lit(0)) > max_bytes, F.lit("size"))
    )
    return j.select(
        *[c for c in links.columns],
        F.when(https, F.col("status")).alias("status"),
        F.when(error.isNull(), F.col("_body")).alias("content"),
        error.alias("error"),
    )


FETCHED = [
    StructField("status", IntegerType()),
    StructField("content", BinaryType()),
    StructField("error", StringType()),
]


def fetch_http(
    links: DataFrame,
    opener: Callable[[str, int], tuple[int, bytes]],
    max_bytes: int = MAX_BYTES,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch each distinct link from the executors.

    ``opener(url, max_bytes)`` returns ``(status, body)`` and raises on
    network failure.  Links are spread over ``partitions`` tasks so that
    downloads run in parallel across the cluster.
    """
    keys = links.schema.fields
    out_schema = StructType(list(keys) + FETCHED)
    names = [f.name for f in keys]
    if partitions:
        links = links.repartition(partitions, "url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(out_schema)
        for batch in batches:
            cols = batch.to_pydict()
            rows = []
            for i in range(batch.num_rows):
                row = {k: cols[k][i] for k in names}
                url = row["url"] or ""
                status = content = error = None
                if not url.lower().startswith("https:"):
                    error = "scheme"
                else:
                    try:
                        status, body = opener(url, max_bytes)
                        if status != 200:
                            error = f"status {status}"
                        elif body is None or len(body) > max_bytes:
                            error = "size"
                        else:
                            content = body
                    except Exception as exc:  # network failure of one link
                        error = f"absent: {type(exc).__name__}"
                rows.append({**row, "status": status, "content": content, "error": error})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return links.mapInArrow(run, out_schema)
