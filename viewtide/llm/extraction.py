"""Extract the main text of web pages using per-host consensus.

Extraction from a single page is unreliable: teasers or replies may be longer than the article.
Pages on the same host share a template, so each page votes for the tag-and-class path of its best
container. A second pass then extracts text from every page using its host's winning paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from viewtide.llm.batches import with_computed_columns
from viewtide.llm.columns import get_unused_column_name, url_host
from viewtide.llm.containers import ParsedPage
from viewtide.llm.lookups import join_lookup
from viewtide.sources.storage import broadcast_if_small, written


def find_consensus_paths(
    pages: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html",
    min_share: float = 0.2,
) -> DataFrame:
    """Return, per `host`, the `paths` with at least two votes and `min_share` of the host's votes.

    Paths are sorted by descending vote count, then by path. Each row with a host and any prose has
    one vote. Votes are aggregated before the shuffle, and a host has at most 1 / `min_share` paths,
    so large hosts do not cause task skew.
    """

    def find_best_paths(htmls: pa.Array) -> list[pa.Array]:
        best_containers = (ParsedPage(html or "").best() for html in htmls.to_pylist())
        return [pa.array((best and best.path for best in best_containers), pa.string())]

    host_pages = pages.select(
        url_host(url_col).alias("host"), col(html_col).alias("html")
    ).dropna()
    votes = with_computed_columns(
        host_pages, ["html"], {"path": "string"}, find_best_paths, keep_inputs=False
    )
    vote_counts = written(
        votes.dropna().groupBy("host", "path").agg(count("*").alias("votes"))
    )
    host_totals = broadcast_if_small(
        vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    )
    meets_threshold = (col("votes") >= 2) & (col("votes") / col("turnout") >= min_share)
    ranked_paths = sort_array(collect_list(struct(-col("votes"), "path")))["path"]
    return (
        vote_counts.join(host_totals, "host")
        .where(meets_threshold)
        .groupBy("host")
        .agg(ranked_paths.alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    consensus: DataFrame | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its main `text` and the `path` it was extracted from.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are removed. `consensus` is the output of `find_consensus_paths`, computed from `pages`
    by default. A page with no host, or none of its host's paths, falls back to its best container.

    Null HTML and pages without an article produce empty text and a null path. All rows are
    preserved, including duplicates. Input columns named `text` or `path` are overwritten.
    """
    if consensus is None:
        consensus = find_consensus_paths(pages, url_col=url_col, html_col=html_col)
    host_col = get_unused_column_name(pages, "host")
    paths_col = get_unused_column_name(pages, "paths")
    paths_by_host = consensus.select(
        col("host").alias(host_col), array_join("paths", " ").alias(paths_col)
    )
    pages_with_paths = join_lookup(pages, url_host(url_col), paths_by_host)

    def extract_batch(htmls: pa.Array, path_lists: pa.Array) -> list[pa.Array]:
        results = map(_extract_page_text, htmls.to_pylist(), path_lists.to_pylist())
        return [pa.array(column, pa.string()) for column in zip(*results, strict=True)]

    output_schema = {"text": "string", "path": "string"}
    return with_computed_columns(
        pages_with_paths,
        [html_col, paths_col],
        output_schema,
        extract_batch,
        keep_inputs=False,
    )


def _extract_page_text(
    html: str | None, winning_paths: str | None
) -> tuple[str, str | None]:
    page = ParsedPage(html or "")
    best_container = page.best()
    matching_paths = (path for path in (winning_paths or "").split() if page.at(path))
    path = next(matching_paths, best_container and best_container.path)
    text = page.text_in(page.at(path)) if path else ""
    return text, path if text else None
