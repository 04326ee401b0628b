"""Main text extraction from web pages using per-host wrapper induction.

Each page is parsed once into its text blocks and its *layout*: the page's expression with the text removed. Spark
aggregates slot usage per host and layout, so later stages scale with the number of layouts rather than pages. A host's
layouts are aligned into a single wrapper, which determines the slots that contain the article in each layout.
Template text is detected by a Spark aggregation over all pages, since alignment may put equal texts in different slots.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gantrywatch.llm.article_slots import find_article_slots
from gantrywatch.llm.html_labels import (
    HEADER,
    HEADINGS,
    BOILERPLATE_TAGS,
    get_role,
    unnamed,
)
from gantrywatch.llm.html_tokens import Text, tokenize
from gantrywatch.llm.page_evidence import match_layout
from gantrywatch.llm.tables import Workspace, stored, text_or_empty, join_with_aggregate
from gantrywatch.llm.texts import iter_text_blocks
from gantrywatch.llm.wrappers import (
    COUNT,
    GROUP,
    Part,
    Usage,
    build_page_expression,
    from_json,
    merged,
)
from gantrywatch.operators.joins import broadcast_if_small

# Approximate number of expressions aligned per task. Hosts with more layouts are merged in multiple rounds.
FAN_IN = 256

# Text counts as template once it appears at the same path in this many distinct articles on a host.
MIN_TEMPLATE_ARTICLES = 3

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_RECURRING_DDL = "recurring array<struct<slot: int, varied: boolean>>"
_PARSED_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "layout_id": pa.binary(),
        "article": pa.int64(),
        "usages": pa.list_(
            pa.struct(dict.fromkeys((*Usage._fields[1:], "path"), pa.int64()))
        ),
        "blocks": pa.list_(pa.string()),
        "slots": pa.list_(pa.int32()),
    }
)


def extract_main_text(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines.

    Null pages, empty pages and pages without an article produce an empty string. Long and malformed pages are parsed
    in full. Pages without a URL are grouped under one host. If several parts of a page have the same weight, the first
    is chosen as the article. Every row is processed, even if its id is null or duplicated, and copies or revisions of
    an article are not mistaken for template text. Other columns are ignored, and empty input produces empty output.
    """
    parsed = stored(_parse(pages), "parsed-pages")
    with Workspace(pages.sparkSession) as workspace:
        layouts = workspace.store(_aggregate_layouts(parsed))
        wrappers = workspace.store(
            _merge_layouts_into_wrappers(layouts, fan_in)
        ).withColumnRenamed("expression", "wrapper")
        content_slots = broadcast_if_small(
            _select_content_slots(layouts, wrappers, fan_in)
        )
    content_blocks = F.filter(
        F.arrays_zip("blocks", "slots"), lambda block: F.get("wanted", block["slots"])
    )
    text = F.array_join(content_blocks["blocks"], "\n")
    return parsed.join(content_slots, ["host", "layout_id"]).select(
        "page_id", "url", text.alias("text")
    )


def infer_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return each ``host`` and its wrapper ``expression``. Parse it with ``wrappers.from_json``, display with ``str``."""
    with Workspace(pages.sparkSession) as workspace:
        return stored(
            _merge_layouts_into_wrappers(
                workspace.store(_aggregate_layouts(workspace.store(_parse(pages)))),
                fan_in,
            ),
            "wrappers",
        )


def _parse(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    raw_pages = pages.select(
        "page_id",
        F.col("url").cast("string"),
        host,
        text_or_empty("html").alias("text"),
    )
    return raw_pages.mapInArrow(
        _parse_page_batches,
        f"{raw_pages.drop('text').schema.toDDL()}, {from_arrow_schema(_PARSED_SCHEMA).toDDL()}",
    )


def _parse_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        pages = (
            page.decode(errors="replace")
            for page in block.rows["text"].cast(pa.binary()).to_pylist()
        )
        columns = {name: block.rows[name] for name in ("page_id", "url", "host")}
        parsed = map(pa.array, zip(*map(_parse_page, pages)), _PARSED_SCHEMA.types)
        yield pa.record_batch(columns | dict(zip(_PARSED_SCHEMA.names, parsed)))


def _parse_page(page: str) -> tuple:
    """Return a page's layout, layout id, article fingerprint, slot usages, text blocks and each block's slot index."""
    tokens = tokenize(page)
    texts = [token for token in tokens if isinstance(token, Text)]
    expression = build_page_expression(tokens)
    blocks = [text.content for text in texts]
    slots = [0] * len(texts)
    usages = []
    heading_indices = []
    for slot_index, (slot, context) in enumerate(_iter_slots_with_context(expression)):
        slot_texts = [blocks[block_index] for block_index in slot.marks]
        normalized_text = (
            re.sub(r"\d+", "0", slot_texts[0]) if slot.label == COUNT else slot_texts[0]
        )
        constant_hash = (
            _hash(normalized_text)
            if slot_texts.count(slot_texts[0]) == len(slot_texts)
            else None
        )
        path_hash = _hash(f"{context.path} {context.element.label} {slot.label}")
        usages.append(
            (
                len(slot_texts),
                sum(map(len, slot_texts)),
                sum(texts[block_index].linked for block_index in slot.marks),
                constant_hash,
                path_hash,
            )
        )
        heading_indices += (
            slot.marks
            if context.element.tag in HEADINGS and not context.is_aside
            else ()
        )
        for block_index in slot.marks:
            slots[block_index] = slot_index
    layout = expression.to_json()
    return (
        layout,
        xxhash.xxh3_128_digest(layout.encode()),
        _article_fingerprint(blocks, sorted(heading_indices)),
        usages,
        blocks,
        slots,
    )


class _Place(NamedTuple):
    """An element, a hash of the tags and roles on its path from the root, and whether any of them is boilerplate."""

    element: Part
    path: int = 0
    is_aside: bool = False

    def entering(self, part: Part) -> "_Place":
        is_header = part.tag == "header" or get_role(part.label) == HEADER
        is_aside = (
            self.is_aside
            or part.tag in BOILERPLATE_TAGS
            or is_header
            and self.element.tag != "article"
        )
        return (
            self
            if part.label == GROUP
            else _Place(part, _hash(f"{self.path} {unnamed(part.label)}"), is_aside)
        )


def _iter_slots_with_context(expression: Part) -> Iterator[tuple[Part, _Place]]:
    ancestors = [_Place(expression)]
    for depth, part in expression.walk():
        del ancestors[depth + 1 :]
        if part.is_slot:
            yield part, ancestors[depth]
        else:
            ancestors.append(ancestors[depth].entering(part))


def _article_fingerprint(blocks: list[str], heading_indices: list[int]) -> int:
    """Return a fingerprint that is stable across copies and revisions of an article.

    Hashes the first heading and any others up to the longest block. Without headings, falls back to the MinHash of
    that block's word trigrams.
    """
    longest_block = max(blocks, key=len, default="")
    if heading_indices:
        last_index = max(heading_indices[0], blocks.index(longest_block))
        return _hash(
            "\n".join(blocks[index] for index in heading_indices if index <= last_index)
        )
    words = longest_block.split()
    return min(
        _hash(" ".join(words[start : start + 3]))
        for start in range(max(len(words) - 2, 1))
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _aggregate_layouts(parsed: DataFrame) -> DataFrame:
    """Return an ``expression`` per host and layout, with slot usage aggregated over all pages that use the layout.

    ``recurring`` lists the slots whose constant text recurs on the host, in this layout or others.
    Pages with the same article fingerprint are counted once.
    """
    layout_keys = ["host", "layout_id"]
    slot_keys = [*layout_keys, "slot", "path"]
    slot_usages = parsed.select(
        *layout_keys, "article", F.posexplode("usages").alias("slot", "usage")
    ).select("*", "usage.*")
    is_constant = (F.min("constant") == F.max("constant")) & (
        F.count("constant") == F.count("*")
    )
    constant = F.when(is_constant, F.min("constant")).alias("constant")
    metrics = Usage._fields[1:-1]
    article_stats = slot_usages.groupBy(*slot_keys, "article").agg(
        *(F.max(metric).alias(metric) for metric in metrics), constant
    )
    totals = F.struct(
        "slot",
        F.count("*").alias("articles"),
        *(F.sum(metric).alias(metric) for metric in metrics),
        constant,
    )
    slot_stats = article_stats.groupBy(slot_keys).agg(totals.alias("usage"), constant)
    slot_stats = join_with_aggregate(
        slot_stats,
        _find_recurring_texts(slot_usages),
        ["host", "path", "constant"],
        "left",
    )
    recurring = F.collect_list(
        F.when(F.col("varied").isNotNull(), F.struct("slot", "varied"))
    )
    usages = F.sort_array(F.collect_list("usage"))
    layout_stats = slot_stats.groupBy(layout_keys).agg(
        usages.alias("usages"), recurring.alias("recurring")
    )
    layouts = join_with_aggregate(
        parsed.select(*layout_keys, "layout").distinct(),
        layout_stats,
        layout_keys,
        "left",
    )
    return layouts.mapInArrow(
        _attach_slot_usage,
        f"host string, layout_id binary, {_RECURRING_DDL}, expression string",
    )


def _find_recurring_texts(slot_usages: DataFrame) -> DataFrame:
    """Return, per ``host`` and ``path``, the ``constant`` hash of each text that recurs in enough distinct articles.

    ``varied`` is true if the path also holds non-recurring text in enough articles.
    """
    path_keys = ["host", "path"]
    text_counts = slot_usages.groupBy(*path_keys, "constant").agg(
        F.count_distinct("article").alias("articles")
    )
    is_recurring = F.col("constant").isNotNull() & (
        F.col("articles") >= MIN_TEMPLATE_ARTICLES
    )
    is_varied = (
        F.sum(F.when(is_recurring, 0).otherwise(F.col("articles")))
        >= MIN_TEMPLATE_ARTICLES
    )
    return join_with_aggregate(
        text_counts.where(is_recurring),
        text_counts.groupBy(path_keys).agg(is_varied.alias("varied")),
        path_keys,
    )


def _attach_slot_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        expressions = []
        for layout, usages in zip(
            batch["layout"].to_pylist(), batch["usages"].to_pylist()
        ):
            slot_usages = [
                Usage(*map(usage.get, Usage._fields)) for usage in usages or ()
            ]
            expressions.append(from_json(layout, slot_usages).to_json())
        output_batch = batch.select(["host", "layout_id", "recurring"])
        yield output_batch.append_column(
            "expression", pa.array(expressions, pa.string())
        )


def _assign_layout_buckets(layouts: DataFrame, fan_in: int) -> DataFrame:
    """Hash each host's layouts into buckets of about ``fan_in``, adding the bucket id as the ``lot`` column."""
    bucket_id = F.pmod(F.xxhash64("layout_id"), F.ceil(F.col("count") / fan_in))
    return (
        join_with_aggregate(layouts, layouts.groupBy("host").count(), "host")
        .withColumn("lot", bucket_id)
        .drop("count")
    )


def _merge_layouts_into_wrappers(layouts: DataFrame, fan_in: int) -> DataFrame:
    """Tree-reduce each host's expressions into one wrapper, aligning them in fewer buckets each round."""
    max_buckets = (
        layouts.groupBy("host")
        .count()
        .agg(F.max(F.ceil(F.col("count") / fan_in)))
        .first()[0]
        or 1
    )
    buckets = _assign_layout_buckets(layouts.drop("recurring"), fan_in)
    while True:
        buckets = buckets.groupBy("host", "lot").applyInArrow(
            _align_bucket, "host string, lot long, expression string"
        )
        if max_buckets == 1:
            return buckets.drop("lot")
        buckets = buckets.withColumn("lot", F.expr(f"lot DIV {fan_in}"))
        max_buckets = -(-max_buckets // fan_in)


def _align_bucket(lot: pa.Table) -> pa.Table:
    """Merge a bucket's expressions, most frequently used first. The result is independent of row order."""
    wrapper = merged(
        sorted(
            map(from_json, sorted(lot["expression"].to_pylist())),
            key=_count_articles,
            reverse=True,
        )
    )
    return (
        lot.select(["host", "lot"])
        .slice(0, 1)
        .append_column("expression", pa.array([wrapper.to_json()]))
    )


def _count_articles(expression: Part) -> int:
    return max((slot.usage.articles for slot in expression.slots()), default=0)


def _select_content_slots(
    layouts: DataFrame, wrappers: DataFrame, fan_in: int
) -> DataFrame:
    """Return each layout's content slot mask as ``wanted``. The wrapper is shuffled and parsed only once per bucket."""
    layouts_by_bucket = _assign_layout_buckets(layouts, fan_in).groupBy("host", "lot")
    bucket_wrappers = (
        _assign_layout_buckets(layouts, fan_in).select("host", "lot").distinct()
    )
    bucket_wrappers = wrappers.join(bucket_wrappers, "host").groupBy("host", "lot")
    return layouts_by_bucket.cogroup(bucket_wrappers).applyInArrow(
        _select_slots_in_bucket, "host string, layout_id binary, wanted array<boolean>"
    )


def _select_slots_in_bucket(lot: pa.Table, wrappers: pa.Table) -> pa.Table:
    wrapper = from_json(wrappers["wrapper"][0].as_py())
    slot_masks = []
    for expression, recurring_entries in zip(lot["expression"], lot["recurring"]):
        layout = from_json(expression.as_py())
        recurring = {
            entry["slot"]: entry["varied"] for entry in recurring_entries.as_py() or ()
        }
        content_slots = find_article_slots(match_layout(layout, wrapper, recurring))
        slot_masks.append(
            [slot_index in content_slots for slot_index, _ in enumerate(layout.slots())]
        )
    return lot.select(["host", "layout_id"]).append_column(
        "wanted", pa.array(slot_masks, pa.list_(pa.bool_()))
    )
