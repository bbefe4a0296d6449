"""Extract the main text of web pages by inferring each site's template from all of its pages.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003):

1. Tokens with the same occurrence vector across a host's pages, and with enough support, form equivalence classes.
2. Classes that are ordered and nested on nearly all of their pages form the template. Its text is boilerplate.
3. Variable content fills the slots between template tokens. Per-host slot totals separate articles from navigation.

Every step is an aggregation or a per-page map, so a large host's pages are never collected into a single task.
"""

from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.markup import TEXT, Outline, Page
from rollcall.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    map_batches,
    apply_text_udf,
    text_bytes,
)
from rollcall.llm.templates import SiteTemplate
from rollcall.operators.joins import null_safe_join
from rollcall.sources.scratch import materialize

# Fraction of a class's pages that must agree on token order. Below 1 so a few malformed pages cannot break a template.
MIN_VALID_FRACTION = 0.9

_TOKENS_SCHEMA = (
    "struct<outline: struct<keys: array<bigint>, kinds: array<tinyint>, prose: array<int>, links: array<int>>, "
    "occurrences: array<struct<token: bigint, is_markup: boolean, times: int>>>"
)
_PAGES_PER_BATCH = 256


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_fraction: float = 0.3
) -> DataFrame:
    """Return one row per ``host`` with a template: its ``classes`` in token order and its slot statistics, ``tallies``.

    A class must contain markup and appear on at least ``min_pages`` pages and ``min_fraction`` of the host's pages,
    which also limits a template to the size of a few pages. Hosts with the same prose on every page have no template.
    """
    tokens = apply_text_udf(
        pages.sparkSession, _tokenize_page, _TOKENS_SCHEMA, column="html"
    )
    tokenized = pages.select(_extract_host(), tokens.alias("tokens")).filter(
        "host IS NOT NULL"
    )
    tokenized = materialize(
        tokenized.select(
            "host", "tokens.*", F.monotonically_increasing_id().alias("page")
        )
    )
    outlines = tokenized.select("host", "outline")

    candidates = materialize(
        _find_equivalence_classes(tokenized, min_pages, min_fraction)
    )
    token_orders = _map_pages_with_template(
        outlines,
        _group_classes_by_host(candidates),
        _get_valid_orders,
        "host string, tokens array<bigint>",
    )
    valid_classes = (
        token_orders.groupBy("host", "tokens")
        .count()
        .withColumn("name", F.array_min("tokens"))
        .join(
            candidates.select("host", F.array_min("tokens").alias("name"), "support"),
            ["host", "name"],
        )
        .filter(F.col("count") >= MIN_VALID_FRACTION * F.col("support"))
    )
    templates = _group_classes_by_host(valid_classes)

    slot_stats = (
        _map_pages_with_template(
            outlines,
            templates,
            _compute_slot_stats,
            "host string, key bigint, depth int, prose bigint, links bigint",
        )
        .groupBy("host", "key", "depth")
        .agg(F.sum("prose").alias("prose"), F.sum("links").alias("links"))
        .filter("prose + links > 0")
        .groupBy("host")
        .agg(
            F.collect_list(F.struct("key", "depth", "prose", "links")).alias("tallies")
        )
        .filter(F.array_max("tallies.prose") > 0)
    )
    return materialize(templates.join(slot_stats, "host"))


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` (one block per line, empty if none) for every input row.

    Null HTML is treated as empty, and malformed or truncated HTML is parsed as far as possible. Pages without a usable
    URL or a host template fall back to their own markup. Duplicate rows and null ids are processed normally, and text
    is never truncated. Only one region at a given depth can contain enough prose, so there are no ties. Other columns
    are ignored, and empty input returns no rows.
    """
    sources = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        _extract_host(),
        text_bytes("html"),
    )
    return _map_pages_with_template(
        sources,
        templates,
        _extract_main_text,
        "page_id bigint, url string, text string",
    )


def _extract_host() -> Column:
    host = F.regexp_extract(
        F.lower(F.trim("url")), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.nullif(host, F.lit("")).alias("host")


def _find_equivalence_classes(
    tokenized: DataFrame, min_pages: int, min_fraction: float
) -> DataFrame:
    """Group tokens by occurrence vector, keyed by the XOR of its hashed entries to allow partial aggregation."""
    vectors = (
        tokenized.select("host", "page", F.inline("occurrences"))
        .groupBy("host", "token", "is_markup")
        .agg(
            F.count("*").alias("support"),
            F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        )
        .filter(F.col("support") >= min_pages)
    )
    return (
        null_safe_join(vectors, tokenized.groupBy("host").count(), ["host"])
        .filter(F.col("support") >= min_fraction * F.col("count"))
        .groupBy("host", "support", "vector")
        .agg(
            F.array_sort(F.collect_list("token")).alias("tokens"),
            F.bool_or("is_markup").alias("has_markup"),
        )
        .filter("has_markup")
        .select("host", "support", "tokens")
    )


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    """Collect each host's classes in descending order of support, then token count."""
    ranked = F.sort_array(
        F.collect_list(F.struct("support", F.size("tokens"), "tokens")), asc=False
    )
    return materialize(classes.groupBy("host").agg(ranked["tokens"].alias("classes")))


def _map_pages_with_template(
    pages: DataFrame,
    templates: DataFrame,
    func: Callable[[SiteTemplate, dict], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each page with its host's template and return the resulting rows.

    Spark broadcasts the materialized templates if they are small, and otherwise splits skewed join partitions.
    """
    row_type = pa.struct(ddl_to_arrow_schema(schema))

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            template_cache = {}
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(offset, _PAGES_PER_BATCH)
                output_rows = []
                for page, template in zip(
                    chunk.drop_columns("template").to_pylist(), chunk["template"]
                ):
                    if page["host"] not in template_cache:
                        template_cache[page["host"]] = SiteTemplate(
                            **template.as_py() or {}
                        )
                    output_rows += func(template_cache[page["host"]], page)
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    host_templates = templates.select(
        "host", F.struct(*templates.drop("host").columns).alias("template")
    )
    return map_batches(
        pages.join(host_templates, "host", "left"), process_batches, schema
    )


def _tokenize_page(source: bytes) -> tuple:
    outline = Page.read(source).outline
    counts = Counter(zip(outline.keys, outline.kinds))
    return outline, [
        (key, kind != TEXT, count) for (key, kind), count in counts.items()
    ]


def _get_valid_orders(template: SiteTemplate, page: dict) -> list[tuple]:
    token_orders, _ = template.nest(Outline(**page["outline"]))
    return [(page["host"], order) for order in token_orders.values()]


def _compute_slot_stats(template: SiteTemplate, page: dict) -> list[tuple]:
    return [
        (page["host"], *stats) for stats in template.tallies(Outline(**page["outline"]))
    ]


def _extract_main_text(template: SiteTemplate, page: dict) -> list[tuple]:
    return [(page["page_id"], page["url"], template.main_text(Page.read(page["html"])))]
