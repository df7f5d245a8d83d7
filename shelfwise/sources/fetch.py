"""Download book files on the executors with a caller-supplied opener.

The opener is any function ``url -> (status, charset, body)`` (an HTTP
client, an object-store reader, a test stub).  Rows go to the Python
workers in Arrow batches through ``mapInPandas``; each URL is fetched once
where its row sits, so placing rows first (for example by packed bins, see
``place_by_bin``) spreads the download work evenly.  A failing URL becomes a
row with an error message and a null body; it never stops the job.  The
result has the ``book_files`` schema, so the text plans use it unchanged.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fetch loop runs in Python workers; ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Opener = Callable[[str], tuple[int, str | None, str | None]]

BOOK_FILES_DDL = ("file_id bigint, url string, fetched_at timestamp, http_status int, "
                  "charset string, body string, error string")


def _fetcher(opener: Opener):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, charset, body, error, fetched = [], [], [], [], []
            for url in batch["url"]:
                fetched.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
                try:
                    code, cs, text = opener(url)
                    status.append(code)
                    charset.append(cs)
                    body.append(text if code == 200 else None)
                    error.append(None if code == 200 else f"http status {code}")
                except Exception as exc:  # a failed download is data, not a job failure
                    status.append(None)
                    charset.append(None)
                    body.append(None)
                    error.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "file_id": batch["file_id"],
                "url": batch["url"],
                "fetched_at": fetched,
                "http_status": pd.array(status, dtype="Int32"),
                "charset": charset,
                "body": body,
                "error": error,
            })

    return fetch


def fetch_book_files(urls: DataFrame, opener: Opener, url_col: str = "url") -> DataFrame:
    """Fetch every distinct URL of ``urls`` where its row is placed; returns book_files rows.

    ``file_id`` is a hash of the URL, so a rerun gives the same ids.
    """
    distinct = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).dropDuplicates(["url"])
    keyed = distinct.select(F.xxhash64("url").alias("file_id"), "url")
    return keyed.mapInPandas(_fetcher(opener), BOOK_FILES_DDL)
