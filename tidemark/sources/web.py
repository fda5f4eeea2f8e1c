"""HTTP fetches and posts run on executors through a caller's transport.

A transport is a plain function, so the same job runs against a real HTTP
client in production and against a recording stub in tests. URLs are fetched
once each (distinct, hash-partitioned across tasks): first their type is asked
for, and only a type that is wanted is followed by the body. Every URL gives one
result or error row; a failing URL never ends the batch.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

# ask(url) -> content type, and fetch(url) -> body; both raise on failure
AskTransport = Callable[[str], str | None]
FetchTransport = Callable[[str], bytes]
# transport(key, payload) -> status code
PostTransport = Callable[[str, str], int]

#: Bytes of bodies that a task hands on at a time.
HELD_BYTES = 16_000_000
FETCH_SCHEMA = "url string, content_type string, downloadable boolean, content binary, error string"


def downloadable(content_type: Column) -> Column:
    """A body is kept when its content type is known and mentions neither text nor html."""
    lowered = F.lower(content_type)
    return content_type.isNotNull() & ~lowered.contains("text") & ~lowered.contains("html")


def _is_downloadable(content_type: str | None) -> bool:
    return content_type is not None and "text" not in content_type.lower() and "html" not in content_type.lower()


def fetch_urls(df: DataFrame, url: str, ask: AskTransport, fetch: FetchTransport, partitions: int | None = None) -> DataFrame:
    """Ask every distinct URL of ``df[url]`` for its type once, and fetch the body of those that are downloadable."""
    urls = df.select(F.col(url).alias("url")).where(F.col("url").isNotNull()).distinct()
    if partitions:
        urls = urls.repartition(partitions, "url")
    columns = ["url", "content_type", "downloadable", "content", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, held = [], 0
        for u in chain.from_iterable(batch["url"] for batch in batches):
            kind, keep, body, error = None, False, None, None
            try:
                kind = ask(u)
                keep = _is_downloadable(kind)
                body = fetch(u) if keep else None
            except Exception as exc:  # one error row per failing URL
                error = f"{type(exc).__name__}: {exc}"
            out.append((u, kind, keep, body, error))
            held += len(body or b"")
            if held >= HELD_BYTES or len(out) >= 1000:
                yield pd.DataFrame(out, columns=columns)
                out, held = [], 0
        yield pd.DataFrame(out, columns=columns)

    ship_package(df.sparkSession)
    return urls.mapInPandas(run, FETCH_SCHEMA)


def download_links(links: DataFrame, target: str, ask: AskTransport, fetch: FetchTransport, folder: str) -> DataFrame:
    """``links`` with what became of each: ``content_type``, ``outcome`` and ``saved_as``.

    The outcome is ``saved``, ``rejected`` by type, or ``failed`` without an
    answer or a body. Bodies are kept as a Parquet table in ``folder``, under
    ``saved_as``: a digest of the target with the target's file ending, so that
    equal targets share a body and no two others do. Links without a target fail.
    """
    ending = F.regexp_extract("url", r"(\.[A-Za-z0-9]{1,8})$", 1)
    outcome = F.when(F.col("content").isNotNull(), "saved").when(F.col("error").isNotNull(), "failed").otherwise("rejected")
    fetched = fetch_urls(links, target, ask, fetch).withColumn("outcome", outcome)
    fetched.withColumn("saved_as", F.when(F.col("outcome") == "saved", F.concat(F.sha2("url", 256), F.lower(ending)))).write.parquet(folder)
    log = links.sparkSession.read.parquet(folder).select(F.col("url").alias("_url"), "content_type", "outcome", "saved_as")
    return links.join(log, F.col(target) == F.col("_url"), "left").drop("_url").withColumn("outcome", F.coalesce("outcome", F.lit("failed")))


def idempotency_key(payload: str, repeat: int = 1) -> str:
    """The payload's SHA-256; a record's further repeats add their number, so that a receiver keeps them all."""
    return hashlib.sha256((payload if repeat == 1 else f"{payload}#{repeat}").encode("utf-8")).hexdigest()


def webhook_sink(df: DataFrame, payload: str, transport: PostTransport, attempts: int = 3) -> None:
    """Post each row's JSON ``payload`` with an idempotency key, at least once.

    Equal rows are counted first and posted under keys of their own, which are
    the same in every run. Each partition posts its rows; a failed post is retried up to ``attempts``
    times, and task retries may post again, which the key lets the receiver
    ignore.
    """
    def post(rows) -> None:
        for row in rows:
            body = row[payload]
            json.loads(body)
            key = idempotency_key(body, row["repeat"])
            for attempt in range(attempts):
                try:
                    status = transport(key, body)
                    if status < 300:
                        break
                    if attempt == attempts - 1:
                        raise RuntimeError(f"the receiver refused record {key} {attempts} times, last with status {status}")
                except OSError:
                    if attempt == attempts - 1:
                        raise

    ship_package(df.sparkSession)
    counted = df.groupBy(payload).agg(F.count(F.lit(1)).alias("_times"))
    counted.select(payload, F.explode(F.sequence(F.lit(1), "_times")).alias("repeat")).foreachPartition(post)
