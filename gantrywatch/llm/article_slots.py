"""Identify the slots of a page that contain the article.

Nodes that the site's markup declares as boilerplate are removed first. The *content node* is then the node with most
of the text that varies between articles, and the article spans from its title to the last node that continues the
content node. Every slot in that span is included except template text, navigation and trailing comments.
"""

from collections.abc import Iterator

from gantrywatch.llm.html_labels import (
    AROUND,
    COMMENTS,
    HEADER,
    HEADINGS,
    HINTED,
    STORY,
    BOILERPLATE_TAGS,
    UNWANTED,
    is_embed,
)
from gantrywatch.llm.page_evidence import ARTICLE_TAGS, CELL_TAGS, LABEL_TAGS, Node
from gantrywatch.llm.wrappers import COUNT, LINKS


def find_article_slots(page: Node) -> set[int]:
    """Return the indices of the slots that make up a page's article."""
    _drop_boilerplate(page)
    if not page.children:
        return set()
    content_node = _find_content_node(page)
    _drop_trailing_comments(content_node)
    return {
        slot
        for node in _expand_content_node(content_node, page)
        for slot in _iter_content_slots(node)
    }


def _drop_boilerplate(page: Node) -> None:
    for node in page.walk():
        retained_children, follows_embed = [], False
        for child in node.children:
            if (
                child.tag == "header"
                or child.role == HEADER
                and child.tag not in CELL_TAGS
            ):
                retained_children += _get_article_headings(child)
            elif _is_boilerplate(child, page.weight):
                follows_embed |= child.after_insert or is_embed(child.label)
            else:
                child.after_insert |= follows_embed
                follows_embed = is_embed(child.label)
                retained_children.append(child)
        node.children = retained_children
        for child in retained_children:
            child.parent = node
    page.add_up()


def _get_article_headings(header: Node) -> list[Node]:
    """Return the headings of an article's own header. For other headers, return only titles that vary by page."""
    headings = [node for node in header.walk() if node.tag in HEADINGS]
    if header.within == "article":
        return headings
    if header.within or header.parent.role == STORY:
        return [heading for heading in headings if heading.weight]
    return [
        heading
        for heading in headings
        if heading.totals.titles and heading.totals.varying_slots
    ]


def _is_boilerplate(node: Node, page_weight: float) -> bool:
    totals = node.totals
    if node.tag in BOILERPLATE_TAGS:
        return True
    if (
        node.tag != "form"
        and node.role not in (UNWANTED, COMMENTS, AROUND, HINTED)
        or _has_title_and_paragraphs(node)
    ):
        return False
    # Forms and elements with names such as 'content-sidebar-wrap' can also wrap the article itself.
    has_most_text = totals.has_text_run and 2 * node.weight > page_weight
    if node.role != COMMENTS and (
        has_most_text or node.within != "article" and totals.declarations
    ):
        return False
    if node.role == HINTED and node.tag != "form":
        return not (node.tag in LABEL_TAGS or _is_body_text(node))
    return not (
        node.role != UNWANTED
        and totals.paragraphs
        and _is_section(node)
        and _is_body_text(node)
    )


def _is_body_text(node: Node) -> bool:
    """Return whether, according to the wrapper, a node is mostly page-specific prose and not a list of records."""
    totals = node.totals
    return (
        2 * totals.running > totals.weight + totals.linked
        and totals.records == totals.headed_records
    )


def _is_section(node: Node) -> bool:
    """Return whether a node is one of several sections with headings, such as a paper's 'discussion'."""
    sections = [
        sibling
        for sibling in node.parent.children
        if sibling.tag == "section" and _starts_with_heading(sibling)
    ]
    return node in sections and any(not section.role for section in sections)


def _find_content_node(node: Node) -> Node:
    """Descend to the node that contains the main text directly rather than in a child container."""
    while node.tag != "article" and (
        containers := [child for child in node.children if not child.part.is_prose]
    ):
        # Teasers and comments can also be ``article`` elements, so an untitled one must outweigh any titled text.
        candidates = [
            child
            for child in containers
            if child.totals.declarations or _has_title_and_paragraphs(child)
        ]
        titled_articles = [
            child
            for child in candidates
            if child.totals.declarations and child.totals.titles
        ]
        best = max(
            titled_articles or candidates or containers, key=lambda child: child.weight
        )
        prose_weight = sum(
            child.weight for child in node.children if child.part.is_prose
        )
        has_title = any(child.tag == "h1" and child.weight for child in node.children)
        if candidates:
            remaining = [child for child in node.children if child not in candidates]
            if (
                has_title
                and not titled_articles
                and prose_weight > best.weight
                and any(child.totals.has_text_run for child in remaining)
            ):
                node.children = remaining
                continue
        elif best.repeated or has_title or 2 * prose_weight >= best.weight:
            break
        node = best
    return node


def _drop_trailing_comments(content_node: Node) -> None:
    """Remove trailing record lists, such as comment threads, and their headings from the content node."""
    node, is_article_tag = content_node, content_node.tag == "article"
    while text_indices := [
        index for index, child in enumerate(node.children) if child.weight
    ]:
        last = node.children[text_indices[-1]]
        start = text_indices[-1]
        if (
            start
            and node.children[start - 1].tag in HEADINGS
            and not _starts_with_heading(last)
        ):
            start -= 1
        first_slot = node.children[start].first_slot()
        has_list_header = first_slot.is_template or first_slot.label == COUNT
        is_record_list = (
            last.totals.records
            and not last.totals.headed_records
            and 2 * last.weight < content_node.weight
        )
        is_sidebar = (
            last.role == HINTED
            and not last.part.is_prose
            and not node.parent
            and len(text_indices) > 1
        )
        if (
            is_record_list
            and (has_list_header or not (is_article_tag or last.part.is_prose))
            or is_sidebar
        ):
            del node.children[start:]
        elif last.part.is_prose:
            return
        else:
            node = last


def _expand_content_node(content_node: Node, page: Node) -> list[Node]:
    """Return the content node, its continuations and the nodes from its title onward, at each level up to the title."""
    title = _find_preceding_title(content_node, page)
    article_nodes = [content_node]
    node = content_node
    title_path = {title} if title else set()
    while title and title.parent:
        title_path.add(title := title.parent)
    at_boundary = content_node.tag in ARTICLE_TAGS
    while node.parent and node not in title_path:
        siblings = node.parent.children
        preceding, following = (
            siblings[: siblings.index(node)][::-1],
            siblings[siblings.index(node) + 1 :],
        )
        if not at_boundary:
            article_nodes += _find_continuation_siblings(node, following, following)
            article_nodes += (
                _find_continuation_siblings(node, preceding, [node, *preceding])
                if not (title_path or content_node.totals.titles)
                else []
            )
        if title_path:
            end = next(
                (
                    index + 1
                    for index, sibling in enumerate(preceding)
                    if sibling in title_path
                ),
                len(preceding),
            )
            article_nodes += (
                sibling
                for sibling in preceding[:end]
                if sibling in title_path or _is_intro_candidate(sibling)
            )
        else:
            article_nodes += (
                _iter_intro_nodes(node, preceding, article_nodes)
                if not at_boundary
                else []
            )
            if any(sibling.weight for sibling in preceding + following):
                break
        node = node.parent
        at_boundary |= node.tag in ARTICLE_TAGS
    return article_nodes


def _find_preceding_title(content_node: Node, page: Node) -> Node | None:
    """Return the last ``h1`` before a content node that has no title, skipping any that could be the site name."""
    title = None
    for node in page.walk() if not content_node.totals.titles else ():
        if node is content_node:
            break
        if (
            node.tag == "h1"
            and node.weight
            and (node.totals.varying_slots or not _starts_with_heading(content_node))
        ):
            title = node
    return title


def _find_continuation_siblings(
    node: Node, siblings: list[Node], nodes_after_gaps: list[Node]
) -> list[Node]:
    """Return the siblings on one side of a node, nearest first, up to the last one that continues its text.

    For each sibling, ``nodes_after_gaps`` holds the node that follows, in document order, the gap leading to that
    sibling. The gap may have contained an embed.
    """
    end = 0
    for position, (sibling, node_after_gap) in enumerate(
        zip(siblings, nodes_after_gaps), 1
    ):
        totals = sibling.totals
        if (
            totals.records > totals.headed_records
            or totals.declarations
            or totals.titles
        ):
            break
        if (
            totals.paragraphs
            and _is_body_text(sibling)
            and _is_continuation(sibling, node, node_after_gap.after_insert)
        ):
            end = position
    return siblings[:end]


def _is_continuation(sibling: Node, body: Node, follows_embed: bool) -> bool:
    """Return whether a sibling with prose continues ``body`` rather than being a side column."""
    if (
        sibling.label == body.label
        and body.label != "div"
        and body.tag not in CELL_TAGS
    ):
        return True
    if sibling.role == HINTED or sibling.first_slot().is_template:
        return False
    sibling_totals = sibling.totals
    body_totals = body.totals
    if (
        sibling.tag == body.tag == "section"
        and sibling_totals.varying_slots
        and _starts_with_heading(sibling)
    ):
        return True
    if (
        2 * sibling_totals.in_paragraphs * body_totals.paragraphs
        < body_totals.in_paragraphs * sibling_totals.paragraphs
    ):
        return False
    # A body with its own title is probably complete, but a side column is a container outside the main content.
    is_same_flow = (
        sibling.part.is_prose
        or sibling_totals.paragraph_runs
        and (body.within or not body_totals.titles)
    )
    return follows_embed or bool(is_same_flow and sibling_totals.varying_slots)


def _iter_intro_nodes(
    node: Node, preceding: list[Node], article_nodes: list[Node]
) -> Iterator[Node]:
    """Yield preceding siblings that vary by page, back to one that starts with a heading. Used if there is no title."""
    for next_sibling, sibling in zip([node, *preceding], preceding):
        if sibling in article_nodes or not sibling.weight:
            continue
        varies_by_page = sibling.totals.varying_slots or sibling.tag in HEADINGS
        if (
            _always_starts_with_heading(next_sibling)
            and sibling.tag not in HEADINGS
            or not (varies_by_page and _is_intro_candidate(sibling))
        ):
            return
        yield sibling


def _is_intro_candidate(node: Node) -> bool:
    return not (node.totals.records or node.totals.declarations)


def _starts_with_heading(node: Node) -> bool:
    return not node.part.is_slot and node.first_slot().parent.tag in HEADINGS


def _always_starts_with_heading(node: Node) -> bool:
    """Return whether a node starts with a heading on every page of the site.

    A heading that appears on only some pages is a subheading, which means the title is elsewhere.
    """
    if node.tag in HEADINGS or not _starts_with_heading(node):
        return node.tag in HEADINGS
    heading = node.first_slot().parent
    if heading.part not in heading.parent.part.members():
        return True
    for partner in heading.parent.partners:
        first_prose = next((part for part in partner.parts if part.is_prose), None)
        if first_prose and first_prose.tag in HEADINGS and not first_prose.optional:
            return True
    return not heading.totals.varying_slots


def _has_title_and_paragraphs(node: Node) -> bool:
    """Return whether a node has its own main heading and a run of paragraphs, and is not a repeated item."""
    return node.totals.titles > 0 and node.totals.has_text_run and not node.repeated


def _iter_content_slots(root: Node) -> Iterator[int]:
    """Yield the slot indices under a node, excluding template text and navigation."""
    for node in root.walk():
        if node.part.is_slot and (
            node.parent.tag in LABEL_TAGS
            or not (node.is_template or node.label == LINKS)
        ):
            yield node.slot
        node.children = [child for child in node.children if _is_text(child)]


def _is_text(node: Node) -> bool:
    if node.part.is_slot or node.tag in LABEL_TAGS:
        return True
    return node.totals.own_slots > 0 and (
        node.tag == "p" or node.totals.linked <= node.weight
    )
