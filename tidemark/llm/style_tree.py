"""Main content extraction from web pages using a site style tree.

All pages of a host are merged into one tree, where elements with the same path share a node.
Template boilerplate has the same layout and text on every page, so its entropy is low, whereas
page-specific content has high entropy (Yi, Liu and Li, "Eliminating noisy information in web pages
for data mining", 2003). The tree is built with a plain aggregation, so even a very large host is
distributed across all tasks.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count_if,
    format_string,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tidemark.llm.html_dom import parse, stable_hash
from tidemark.llm.html_pruning import Importance, extract_page_text
from tidemark.llm.tables import deduplicate_by_key, materialize_table
from tidemark.llm.workers import to_byte_strings, map_texts, to_strings
from tidemark.operators.joins import lookup_join
from tidemark.storage import tidies_up

# Nodes are joined onto every page row, so they are packed as the path plus three bytes per node.
_PACKED_NODE_DTYPE = np.dtype(
    [("path", ">i8"), *((name, "u1") for name in Importance._fields)]
)

# Trees up to this size are joined whole, which avoids shuffling their pages. Does not affect results.
_WHOLE_TREE_NODES = 1024


@tidies_up
def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, min_pages: int = 3
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url`` and ``text``.

    A subtree is pruned if its importance is below ``threshold`` at every node. Entropy cannot
    distinguish rotating ads or comments from an article, and is unreliable for hosts with few
    pages, so subtrees whose markup identifies them as boilerplate are pruned too. Text blocks are
    trimmed and joined by line breaks, with character references decoded and whitespace collapsed.

    A page that is null, empty or has no article yields an empty text. A page whose ``url`` has no
    host is processed without a style tree. Rows with a null ``page_id`` are dropped and the rest
    are deduplicated by ``page_id``. Other columns are ignored. Empty input returns no rows.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    joined = _join_style_trees(
        pages.withColumn("host", _host_hash()), build_site_style_tree(pages, min_pages)
    )
    schema = "page_id long, url string, text string"
    return map_texts(
        joined, partial(_extract_text_batch, threshold=threshold), schema, "html"
    )


def build_site_style_tree(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return the template nodes of each ``host`` (a hash), with their ``path`` and importance.

    ``styles`` is the number of distinct child sequences of a node. ``presentation`` is the entropy
    of those sequences and ``content`` is the entropy of the node's own text, both with its number
    of ``pages`` as the log base. Pages are deduplicated by text; otherwise an article served under
    many URLs would be mistaken for boilerplate. A node must appear on at least ``min_pages`` pages,
    regardless of how many pages its host has.
    """
    if min_pages < 2:
        raise ValueError("a template takes at least two pages")
    pages_with_host = pages.select(_host_hash().alias("host"), "html").dropna()
    schema = (
        "host long, digest long, nodes array<struct<path: long, style: int, text: int>>"
    )
    outlines = map_texts(pages_with_host, _extract_outlines, schema, "html")
    distinct_outlines = outlines.groupBy("host", "digest").agg(
        F.min("nodes").alias("nodes")
    )
    variants = distinct_outlines.select("host", inline("nodes")).select(
        "host", "path", posexplode(array("style", "text")).alias("aspect", "variant")
    )

    count = col("count")
    is_style = col("aspect") == 0
    n_pages = F.sum(when(is_style, count))

    def entropy(condition: Column) -> Column:
        return 1 - try_divide(
            F.sum(when(condition, count * log(count))), n_pages * log(n_pages)
        )

    return materialize_table(
        variants.groupBy("host", "path", "aspect", "variant")
        .count()
        .groupBy("host", "path")
        .agg(
            n_pages.alias("pages"),
            count_if(is_style).alias("styles"),
            entropy(is_style).alias("presentation"),
            entropy(~is_style).alias("content"),
        )
        .filter(col("pages") >= min_pages)
    )


def _join_style_trees(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a ``tree`` column: the host's full tree if it is small, else only the page's own nodes."""
    tree_sizes = nodes.groupBy("host").count()
    hosts = pages.select("host")
    large_hosts = materialize_table(
        tree_sizes.filter(col("count") > _WHOLE_TREE_NODES).select("host")
    )
    host_trees = materialize_table(
        _pack_tree(lookup_join(nodes, large_hosts, ["host"], "left_anti"), "host")
    )
    if large_hosts.isEmpty():
        return lookup_join(pages, host_trees, ["host"], "left", like=hosts)

    small_host_pages = lookup_join(
        pages, large_hosts, ["host"], "left_anti", like=hosts
    )
    large_host_pages = lookup_join(
        pages, large_hosts, ["host"], "left_semi", like=hosts
    )
    paths = materialize_table(
        map_texts(
            large_host_pages,
            _extract_node_paths,
            "page_id long, host long, path long",
            "html",
        )
    )
    page_trees = materialize_table(
        _pack_tree(lookup_join(paths, nodes, ["host", "path"]), "page_id")
    )
    # Never broadcast: pages share most nodes, so this table is far larger in memory than on disk.
    with_page_trees = large_host_pages.join(page_trees.hint("merge"), "page_id", "left")
    return lookup_join(
        small_host_pages, host_trees, ["host"], "left", like=hosts
    ).unionByName(with_page_trees)


def _pack_tree(nodes: DataFrame, key: str) -> DataFrame:
    fields = (col("styles"), col("presentation") * 255, col("content") * 255)
    quantized = [least(F.round(field), lit(255)).cast("int") for field in fields]
    packed = sort_array(
        collect_list(format_string("%016x%02x%02x%02x", "path", *quantized))
    )
    return nodes.groupBy(key).agg(unhex(array_join(packed, "")).alias("tree"))


def _host_hash() -> Column:
    hostname = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return when(hostname != "", xxhash64(lower(hostname)))


def _extract_outlines(batch: pa.RecordBatch) -> list:
    """Return a digest of each page's likely article, and each node's path, style and text hashes."""
    digests, outlines = [], []
    for page in map(parse, to_strings(batch["html"], errors="replace")):
        digests.append(stable_hash(extract_page_text(page, {}, threshold=0)))
        outlines.append(
            [
                (
                    node.path,
                    stable_hash(
                        " ".join([page.nodes[child].label for child in node.children])
                    )
                    >> 32,
                    stable_hash("\n".join(node.texts)) >> 32,
                )
                for node in page.nodes
            ]
        )
    return [batch["host"], digests, outlines]


def _extract_node_paths(batch: pa.RecordBatch) -> list:
    pages = map(parse, to_strings(batch["html"], errors="replace"))
    row_paths = [
        (row, node.path) for row, page in enumerate(pages) for node in page.nodes
    ]
    rows, paths = np.array(row_paths, np.int64).reshape(-1, 2).T
    return [batch["page_id"].take(rows), batch["host"].take(rows), paths]


@lru_cache(maxsize=256)
def _unpack_tree(tree: bytes) -> dict[int, Importance]:
    nodes = np.frombuffer(tree, _PACKED_NODE_DTYPE).tolist()
    return {
        path: Importance(n_styles, presentation / 255, content / 255)
        for path, n_styles, presentation, content in nodes
    }


def _extract_text_batch(batch: pa.RecordBatch, threshold: float) -> list:
    pages = zip(
        to_strings(batch["html"], errors="replace"), to_byte_strings(batch["tree"])
    )
    texts = [
        extract_page_text(parse(html), _unpack_tree(tree), threshold)
        for html, tree in pages
    ]
    return [batch["page_id"], batch["url"], texts]
