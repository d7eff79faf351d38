"""Crawl walks over stored pages: Next-link chains and link reach.

A crawl follows Next links page by page, so a chain over n index pages has n
steps.  Walking it one join per step would need n Spark jobs; instead both
walks use pointer doubling over the link graph, which needs about log2(n)
rounds of joins:

* ``J_k`` holds the pairs (a, b) where b is 2^k Next steps after a; it is
  built by joining ``J_{k-1}`` with itself.
* :func:`follow_next_pages` extends every open chain from 2^k to 2^(k+1)
  steps per round with one join against ``J_k``, and closes a chain when it
  ends or first revisits a page.
* :func:`crawl_reach` computes link depths (shortest paths) by relaxing
  depths along ``J_0, J_1, ...`` (any Next-path length is a sum of distinct
  powers of two) alternated with one step over all links, until no depth
  improves; the chain pass is repeated only when a page that starts a Next
  chain got a better depth.

Every round is a distributed join; the Spark driver only tests whether any chain
is still open (or any depth changed).  Intermediate tables are checkpointed
to the session's shared checkpoint folder so that lineage stays short and a
lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.model import SEED_INDEX_PATH, SITE_BASE_URL
from carlot.operators.extract import extract_detail_links, extract_next_page, fetched_pages
from carlot.session import work_root

log = logging.getLogger(__name__)

URL_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def url_path(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, URL_PATH, 1)


def seed_pages(pages: DataFrame, seed_path: str = SEED_INDEX_PATH) -> DataFrame:
    """Readable pages whose URL path is exactly the seed index path (any query)."""
    return fetched_pages(pages).where(url_path("url") == seed_path).select("page_id", "url")


def page_for_url(pages: DataFrame) -> DataFrame:
    """For each URL, the readable page a crawl lands on: the earliest fetch,
    ties to the smallest page_id.  Columns: url, page_id."""
    first = F.min(F.struct("fetched_at", "page_id")).alias("_f")
    return (fetched_pages(pages).groupBy("url").agg(first)
            .select("url", F.col("_f.page_id").alias("page_id")))


def next_page_edges(parsed: DataFrame, pages: DataFrame, base_url: str = SITE_BASE_URL) -> DataFrame:
    """Page-level Next edges (src, dst): at most one per page."""
    nxt = extract_next_page(parsed, base_url).where(F.col("next_url").isNotNull())
    return (nxt.join(page_for_url(pages).withColumnRenamed("url", "next_url")
                     .withColumnRenamed("page_id", "dst"), "next_url")
            .select(F.col("page_id").alias("src"), "dst"))


def _ckpt(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint()


def _double(j: DataFrame) -> DataFrame:
    """Pairs two hops apart: (a, c) for (a, b) and (b, c) in ``j``."""
    a = j.select(F.col("src"), F.col("dst").alias("_mid"))
    b = j.select(F.col("src").alias("_mid"), F.col("dst"))
    return a.join(b, "_mid").select("src", "dst").distinct()


def follow_next_pages(parsed: DataFrame, pages: DataFrame, seed_path: str = SEED_INDEX_PATH,
                      base_url: str = SITE_BASE_URL) -> DataFrame:
    """Follow Next links from each seed page until the chain ends or would
    revisit a page.  Rows: seed_page_id, step (0 for the seed), page_id, url.
    """
    edges = _ckpt(next_page_edges(parsed, pages, base_url))
    jump = edges
    open_ = _ckpt(seed_pages(pages, seed_path)
                  .select(F.col("page_id").alias("seed_page_id"), F.lit(0).cast("long").alias("step"),
                          "page_id"))
    done = []
    span = 1
    while True:
        shifted = (open_.join(jump.withColumnRenamed("src", "page_id"), "page_id")
                   .select("seed_page_id", (F.col("step") + span).alias("step"),
                           F.col("dst").alias("page_id")))
        walk = _ckpt(open_.unionByName(shifted))
        first = walk.groupBy("seed_page_id", "page_id").agg(F.min("step").alias("_first"))
        repeat = (walk.join(first, ["seed_page_id", "page_id"])
                  .where(F.col("step") > F.col("_first"))
                  .groupBy("seed_page_id").agg(F.min("step").alias("_stop")))
        # One row per open seed: where its chain first repeats, and whether it
        # is finished (repeated, or ended before filling this round's span).
        per_seed = _ckpt(walk.groupBy("seed_page_id").agg(F.count(F.lit(1)).alias("_n"))
                         .join(repeat, "seed_page_id", "left")
                         .withColumn("_closed", F.col("_stop").isNotNull() | (F.col("_n") < 2 * span)))
        closed = per_seed.where("_closed")
        done.append(walk.join(closed.select("seed_page_id", "_stop"), "seed_page_id")
                    .where(F.col("_stop").isNull() | (F.col("step") < F.col("_stop")))
                    .drop("_stop"))
        still_open = per_seed.where(~F.col("_closed")).select("seed_page_id")
        if still_open.isEmpty():
            break
        open_ = walk.join(still_open, "seed_page_id", "left_semi")
        jump = _ckpt(_double(jump))
        span *= 2
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    urls = fetched_pages(pages).select("page_id", "url")
    return (out.join(urls, "page_id")
            .select("seed_page_id", F.col("step").cast("int").alias("step"), "page_id", "url")
            .orderBy("seed_page_id", "step"))


def crawl_reach(parsed: DataFrame, pages: DataFrame, seed_path: str = SEED_INDEX_PATH,
                base_url: str = SITE_BASE_URL) -> DataFrame:
    """Every stored URL a crawl reaches from the seed pages by advert and Next
    links, with its depth (fewest link steps) and its number of fetches."""
    stored = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    readable = fetched_pages(pages).select("page_id", F.col("url").alias("src"))
    detail = extract_detail_links(parsed, base_url).select("page_id", F.col("url").alias("dst"))
    nxt = extract_next_page(parsed, base_url).select("page_id", F.col("next_url").alias("dst"))

    def url_edges(links: DataFrame) -> DataFrame:
        return (links.where(F.col("dst").isNotNull()).join(readable, "page_id")
                .select("src", "dst").distinct()
                .join(stored.select(F.col("url").alias("dst")), "dst", "left_semi"))

    next_edges = _ckpt(url_edges(nxt))
    all_edges = _ckpt(url_edges(detail).unionByName(next_edges).distinct())

    # Next jumps of 2^k steps, until none is left or paths are longer than
    # the number of URLs that have them (no shortest path is longer).  Only URLs
    # with a single Next target take part, so a jump table never outgrows the
    # first one; where Next forks, the ordinary step follows all targets.
    single = _ckpt(next_edges.groupBy("src").agg(F.min("dst").alias("dst"), F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") == 1).select("src", "dst"))
    n_src = single.count()
    jumps = [single]
    while 2 ** len(jumps) <= n_src and not jumps[-1].isEmpty():
        jumps.append(_ckpt(_double(jumps[-1])))

    def relax(depth: DataFrame, edges: DataFrame, step: int) -> DataFrame:
        # Each depth row yields itself and its successors ``step`` further;
        # the depth table is read once, so chained steps keep a linear plan.
        j = depth.join(edges.withColumnRenamed("src", "url"), "url", "left")
        cand = F.explode(F.array(
            F.struct(F.col("url").alias("u"), F.col("depth").alias("d")),
            F.struct(F.col("dst").alias("u"), (F.col("depth") + step).alias("d"))))
        return (j.select(cand.alias("c")).where(F.col("c.u").isNotNull())
                .groupBy(F.col("c.u").alias("url")).agg(F.min("c.d").alias("depth")))

    depth = _ckpt(seed_pages(pages, seed_path).select("url").distinct()
                  .select("url", F.lit(0).cast("long").alias("depth")))
    chain_sources = single.select(F.col("src").alias("url"))
    along_chains = True
    while True:
        # Along Next chains (all jump tables, shortest first), only when a
        # depth that can start a chain changed; then one step over all links.
        if along_chains:
            for k, j in enumerate(jumps):
                depth = relax(depth, j, 2 ** k)
            depth = _ckpt(depth)
        new = _ckpt(relax(depth, all_edges, 1))
        changed = (new.join(depth.withColumnRenamed("depth", "_old"), "url", "left")
                   .where(F.col("_old").isNull() | (F.col("depth") < F.col("_old")))
                   .select("url"))
        if changed.isEmpty():
            break
        along_chains = not changed.join(chain_sources, "url", "left_semi").isEmpty()
        depth = new
    return (depth.join(stored, "url")
            .select("url", F.col("depth").cast("int").alias("depth"), "fetches")
            .orderBy("depth", "url"))
