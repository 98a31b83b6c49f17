"""Main-text extraction for web pages, based on detecting content repeated across a host's pages.

Each page is tokenized into a stream of tags and words. A suffix array over a host's concatenated streams finds
long substrings shared by distinct pages. Blocks covered by them are dropped as boilerplate; unique ones are kept.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, sizes_to_offsets, row_sums
from tillhouse.llm.frames import make_arrow_text_udf
from tillhouse.llm.host_repeats import TokenStreams, find_host_repeats, apply_per_shard
from tillhouse.llm.markup import BLOCK_FIELDS, Block, extract_text_blocks
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize

_PAGE_OVERHEAD_BYTES = 256
_COPY_FACTOR = 10


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a repeated block as boilerplate.

    A block is boilerplate if at least ``coverage`` of its words lie in substrings of ``min_tokens`` tags and words
    shared by at least two pages and ``page_share`` of the host's pages. Inside an ``article`` or ``main`` element,
    where authors quote each other, the stricter template threshold applies: five pages and ``template_share``.

    Ads and menus may differ on every page, so repetition alone cannot detect them. With ``trust_markup``, unique
    blocks are also dropped if the markup places them in page chrome or outside a declared article.
    """

    min_tokens: int = 8
    coverage: float = 0.8
    page_share: float = 0.05
    template_share: float = 0.8
    trust_markup: bool = True


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without ``www.``, or an empty string if the URL has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.coalesce(host, F.lit(""))


def _make_parser():
    block_type = pa.struct(
        zip(
            Block._fields,
            (pa.string(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()),
        )
    )

    def parse(pages: pa.Array) -> dict:
        blocks = [
            list(map(tuple, extract_text_blocks(page or "")))
            for page in pages.to_pylist()
        ]
        return {"blocks": pa.array(blocks, pa.list_(block_type))}

    return parse


def _extract_shard_texts(
    pages: pa.Table, repeats: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    streams = TokenStreams(pages)
    blocks, bounds = streams.blocks, streams.bounds
    support = streams.support(repeats, rules.min_tokens)
    host_pages = pc.max(repeats["pages"]).as_py() or 0
    in_chrome, in_article, mostly_links = (
        np.array(blocks.field(name), bool) & rules.trust_markup
        for name in ("furniture", "in_article", "mostly_links")
    )

    def flag_repeated(min_pages: int, min_share: float) -> np.ndarray:
        """Flag blocks covered by substrings found in at least ``min_pages`` and ``min_share`` of the host's pages."""
        is_shared = support >= max(min_pages, math.ceil(min_share * host_pages))
        return streams.flagged_words(is_shared) >= rules.coverage * streams.words

    def count_page_words(mask: np.ndarray) -> np.ndarray:
        return np.repeat(row_sums(streams.words * mask, bounds), np.diff(bounds))

    def select_unique(content: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Select unique content blocks. A page with almost none is a duplicate, so leave it for deduplication."""
        unique = content & ~repeated
        return np.where(
            _COPY_FACTOR * count_page_words(unique) >= count_page_words(content),
            unique,
            content,
        )

    in_article &= ~in_chrome
    article_content = select_unique(in_article, flag_repeated(5, rules.template_share))
    other_content = select_unique(
        ~in_article & ~flag_repeated(2, rules.template_share),
        flag_repeated(2, rules.page_share),
    )
    is_main = article_content | (
        other_content & ~in_chrome & ~mostly_links & (count_page_words(in_article) == 0)
    )
    texts = to_list_array(
        blocks.field("text").filter(is_main).cast(pa.string()),
        sizes_to_offsets(row_sums(is_main, bounds)),
    )
    extracted = {
        "text": pc.binary_join(texts, " "),
        "repeated": row_sums(~(article_content | other_content), bounds),
    }
    return pa.table({"id": pages["id"], "url": pages["url"], **extracted})


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    shard_bytes: int = 2 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page with its id, URL, main ``text``, ``n_chars`` and ``n_repeated_blocks``.

    The text consists of the non-boilerplate blocks (see :class:`BoilerplateRules`) in page order, joined by single
    spaces, with character references decoded. Scripts, styles and the title are always excluded.

    Each host's pages are hash-partitioned into shards of about ``shard_bytes``, so no task holds an entire large
    host. Repeats are counted across all of a host's shards, so the result does not depend on the shard size.

    Null or empty HTML produces empty text, and long pages are not truncated. Pages with a null or hostless URL
    are grouped as one host. Ids are passed through and may be null or duplicated; identical pages are counted
    once, but each gets its text. Other columns are ignored, and empty input produces empty output.
    """
    renamed = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        F.col(html_column).alias("html"),
    )
    with_host = renamed.withColumn("host", extract_host(F.col("url")))
    page_bytes = F.coalesce(F.octet_length("html"), F.lit(0)) + _PAGE_OVERHEAD_BYTES
    hosts = with_host.groupBy("host").agg(
        F.ceil(F.sum(page_bytes) / shard_bytes).alias("shards")
    )
    large_hosts = materialize(hosts.filter(F.col("shards") > 1))

    n_shards = F.coalesce("shards", F.lit(1)).alias("shards")
    shard = F.pmod(F.xxhash64("id", "url", "html"), n_shards).alias("shard")
    blocks = make_arrow_text_udf(_make_parser, f"blocks array<struct<{BLOCK_FIELDS}>>")(
        F.col("html")
    )["blocks"].alias("blocks")
    parsed = skew_join(with_host, large_hosts, "host", "left").select(
        "host", n_shards, shard, "id", "url", blocks
    )
    digest = F.when(F.size("blocks") > 0, F.xxhash64("blocks.tags", "blocks.text"))
    sharded = parsed.withColumn("digest", digest).repartition("host", "shard")

    repeats = find_host_repeats(
        sharded, rules.min_tokens, min(rules.page_share, rules.template_share)
    )
    schema = f"id {renamed.schema['id'].dataType.simpleString()}, url string, text string, repeated bigint"
    extracted = apply_per_shard(
        sharded, repeats, partial(_extract_shard_texts, rules=rules), schema
    )
    with_length = extracted.select(
        "id", "url", "text", F.length("text").cast("bigint"), "repeated"
    )
    return with_length.toDF(
        id_column, url_column, "text", "n_chars", "n_repeated_blocks"
    )
