"""Classify the parts of a page by matching its layout against the site's wrapper.

Template text is identical across different articles, navigation consists mostly of links, and record lists, such as
comments, are repeated parts with a nested structure.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import pairwise
from statistics import fmean
from typing import NamedTuple

from gantrywatch.llm.html_labels import HEADINGS, get_role, unnamed
from gantrywatch.llm.wrappers import (
    COUNT,
    GAP_LABEL,
    GROUP,
    LIST_ITEM_TAGS,
    LINKS,
    LIST_TAGS,
    TEXT_BLOCK_TAGS,
    Part,
    Usage,
)

ARTICLE_TAGS = frozenset({"article", "main"})
CELL_TAGS = LIST_ITEM_TAGS | {"tr", "td", "th"}

# Headings and cells are often links or identical on every page, but still belong to the surrounding content.
LABEL_TAGS = HEADINGS | CELL_TAGS


class NodeStats(NamedTuple):
    """Per-page statistics for a node and its descendants. A record list counts as a single record."""

    # Characters outside template text and links: in total, in body text or cells, and in paragraphs.
    weight: float = 0
    running: float = 0
    in_paragraphs: float = 0
    # Characters in non-template links.
    linked: float = 0
    paragraphs: float = 0
    # Non-template slot counts: in total, with body text, and known to vary between pages.
    own_slots: int = 0
    running_slots: int = 0
    varying_slots: int = 0
    # Element counts. Declarations are ``article`` and ``main`` elements that are not in a list.
    titles: int = 0
    headings: int = 0
    paragraph_runs: int = 0
    declarations: int = 0
    records: int = 0
    headed_records: int = 0

    @property
    def has_text_run(self) -> bool:
        """Whether there is more body text than a heading and a single paragraph."""
        return self.paragraph_runs > 0 or self.running_slots > 2


class Node:
    """An element or slot of a page, together with the wrapper parts that match it (``partners``)."""

    def __init__(
        self,
        part: Part,
        partners: list[Part],
        parent: "Node | None" = None,
        in_group: bool = False,
    ):
        self.part = part
        self.partners = partners
        self.parent = parent
        self.children: list[Node] = []
        self.label = part.label
        self.tag = part.tag
        self.role = get_role(part.label)
        self.repeated = (
            in_group or part.repeated or any(partner.repeated for partner in partners)
        )
        self.is_record = self.in_record = self.is_template = self.after_insert = False
        # The tag of the nearest ``article`` or ``main`` ancestor and, for slots, the slot's index in the page.
        self.within = parent and (
            parent.tag if parent.tag in ARTICLE_TAGS else parent.within
        )
        self.slot: int | None = None
        self.totals = NodeStats()

    @property
    def weight(self) -> float:
        return self.totals.weight

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order. Callers may modify the children of the node just yielded."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def first_slot(self) -> "Node":
        node = self
        while node.children:
            node = node.children[0]
        return node

    def add_up(self) -> None:
        """Compute ``totals`` bottom-up for this subtree, and prune elements with no remaining slots."""
        for node in reversed(list(self.walk())):
            node.children = [
                child for child in node.children if child.children or child.part.is_slot
            ]
            node.totals = (
                _compute_slot_stats(node)
                if node.part.is_slot
                else _compute_element_stats(node)
            )


def match_layout(
    layout: Part, wrapper: Part, recurring_slots: Mapping[int, bool]
) -> Node:
    """Match a layout against its site's wrapper and return the annotated node tree.

    ``recurring_slots`` maps each slot whose text recurs across many articles to whether article-specific text also
    appears in that position.
    """
    page, slots = Node(layout, [wrapper]), []
    for node in page.walk():
        if node.part.is_slot:
            node.slot = len(slots)
            slots.append(node)
        candidates = [
            member for partner in node.partners for member in partner.members()
        ]
        for part in node.part.parts:
            members = part.members() if part.label == GROUP else [part]
            node.children += (
                Node(
                    member,
                    _find_matching_parts(member, candidates),
                    node,
                    part.label == GROUP,
                )
                for member in members
            )
        for previous, child in pairwise(node.children):
            child.after_insert = previous.label == GAP_LABEL
        node.children = [child for child in node.children if child.label != GAP_LABEL]
    _mark_template(page, recurring_slots)
    _mark_records(page)
    page.add_up()
    return page


def _find_matching_parts(part: Part, candidates: list[Part]) -> list[Part]:
    """Return the most similar candidates with the same tag and role, preferring those that can hold the part's content."""
    matches = [
        other for other in candidates if unnamed(other.label) == unnamed(part.label)
    ]
    if len(matches) < 2:
        return matches
    required = _content_signature(part)
    signatures = map(_content_signature, matches)
    scores = [
        (required <= signature, other.label == part.label, required == signature)
        for other, signature in zip(matches, signatures)
    ]
    return [other for other, score in zip(matches, scores) if score == max(scores)]


def _content_signature(part: Part) -> set[tuple[str, str]]:
    members = (
        (member, inner)
        for member in part.members()
        for inner in (member, *member.members())
    )
    return {
        (unnamed(member.label), "" if inner is member else unnamed(inner.label))
        for member, inner in members
    }


def _mark_template(page: Node, recurring_slots: Mapping[int, bool]) -> None:
    """Mark recurring slots as template, except shared lines and quotations that sit in body text and use its markup."""
    content_nodes, body_nodes = set(), set()
    for node in reversed(list(page.walk())):
        if (
            node in content_nodes
            or node.part.is_slot
            and node.slot not in recurring_slots
        ):
            content_nodes |= {node, node.parent}
    for node in page.walk():
        node.is_template = node.slot in recurring_slots and not (
            node in body_nodes and recurring_slots[node.slot]
        )
        has_text = any(
            child.part.is_prose and child in content_nodes for child in node.children
        )
        for child in node.children:
            if (
                node in body_nodes
                or child.tag in LABEL_TAGS
                or has_text
                and child.part.is_prose
            ):
                body_nodes.add(child)


def _mark_records(page: Node) -> None:
    """Mark record nodes. Under a count heading such as '7 thoughts', even single or unstructured items can be records."""
    count_slots: dict[Node, Node] = {}
    for node in page.walk():
        has_count_heading = node in count_slots
        has_template_count = has_count_heading and count_slots[node].is_template
        for previous, child in zip([None, *node.children], node.children):
            if (
                previous
                and child.tag in LIST_TAGS
                and previous.tag in HEADINGS
                and previous.first_slot().label == COUNT
            ):
                count_slots[child] = previous.first_slot()
            child.is_record = (
                has_template_count
                or (has_count_heading or child.repeated)
                and _has_fields(child)
            )
            child.in_record = node.in_record or child.is_record


def _has_fields(node: Node) -> bool:
    if node.tag != "li":
        return node.tag in ("div", "article") and len(node.children) > 1
    while (
        len(fields := [child for child in node.children if child.tag not in LIST_TAGS])
        == 1
        and not fields[0].repeated
    ):
        node = fields[0]
    return bool(fields)


def _compute_slot_stats(slot: Node) -> NodeStats:
    """Compute a slot's statistics, averaging its sizes in pages with this layout and its site-wide sizes."""
    if slot.is_template:
        return NodeStats()
    layout_usage = slot.part.usage
    site_usage = reduce(
        Usage.plus, (partner.usage for partner in slot.partners), Usage()
    )
    site_usage = site_usage if site_usage.blocks else layout_usage

    def mean_per_page(field: str) -> float:
        return fmean(
            getattr(usage, field) / (usage.blocks if slot.in_record else usage.articles)
            for usage in (layout_usage, site_usage)
        )

    weight = (
        0
        if slot.label == LINKS
        else mean_per_page("characters") - mean_per_page("linked")
    )
    in_paragraph = slot.parent.tag == "p"
    is_body_text = slot.parent.tag in TEXT_BLOCK_TAGS | CELL_TAGS
    sizes = (
        weight,
        weight * is_body_text,
        weight * in_paragraph,
        mean_per_page("linked"),
        mean_per_page("blocks") * in_paragraph,
    )
    return NodeStats(
        *sizes,
        own_slots=1,
        running_slots=is_body_text,
        varying_slots=site_usage.articles > 1 and site_usage.constant is None,
    )


def _compute_element_stats(node: Node) -> NodeStats:
    child_totals = NodeStats(*map(sum, zip(*(child.totals for child in node.children))))
    return child_totals._replace(
        titles=child_totals.titles + (node.tag == "h1" and child_totals.weight > 0),
        headings=child_totals.headings + (node.tag in HEADINGS),
        paragraph_runs=child_totals.paragraph_runs
        + (node.tag == "p" and node.repeated),
        declarations=(
            0
            if node.repeated
            else child_totals.declarations + (node.tag in ARTICLE_TAGS)
        ),
        records=child_totals.records + node.is_record,
        headed_records=child_totals.headed_records
        + (node.is_record and child_totals.headings > 0),
    )
