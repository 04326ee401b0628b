"""Wrapper induction: infer union-free regular expressions over token streams by alignment (Crescenzi et al., 2001).

An expression is a tree of elements, groups and text slots, any of which may be optional or repeated. A single page
becomes an expression once its repeats are collapsed. Aligning two expressions gives one that generalizes both:

- where their texts differ, the constant text becomes a data slot;
- where their elements differ only in their names, any name is allowed;
- where one has more occurrences of a part than the other, the part becomes repeated;
- where one has a part that the other lacks, the part becomes optional.

Aligning all pages of a site gives the site's *wrapper*. No step is limited by a page's nesting depth.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

from gantrywatch.llm.html_labels import HEADINGS, is_embed, get_tag, unnamed
from gantrywatch.llm.html_tokens import Text, Token

PAGE, GROUP = "#page", "#group"

# Placeholder for embedded content without text, such as an image or an ad injected by a script.
GAP_LABEL = "#gap"

# Slot labels: generic text, text that is mostly links, and a heading that contains a count.
TEXT, LINKS, COUNT = _SLOTS = "#text", "#links", "#count"

# Elements that hold prose or a single list item. Two with the same label are treated as the same part.
TEXT_BLOCK_TAGS = HEADINGS | {"p", "pre", "blockquote"}
LIST_ITEM_TAGS = frozenset({"li", "dt", "dd"})

LIST_TAGS = frozenset({"ul", "ol", "dl"})
_PROSE_TAGS = TEXT_BLOCK_TAGS | LIST_TAGS | {"figure"}

# Outside text blocks, text with more than this fraction of its characters in links is treated as navigation.
_LINK_DENSITY_THRESHOLD = 0.7

_COUNT_PATTERN = re.compile(r"^\d+ \D|\(\d+\)$")


class Usage(NamedTuple):
    """Usage statistics for a text slot: counts of distinct ``articles``, text ``blocks`` and their characters.

    ``constant`` is the hash of the text if all occurrences so far are identical.
    """

    articles: int = 0
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    constant: int | None = None

    def plus(self, other: "Usage") -> "Usage":
        if not (self.blocks and other.blocks):
            return self if self.blocks else other
        totals = (left + right for left, right in zip(self[:-1], other[:-1]))
        return Usage(
            *totals, self.constant if self.constant == other.constant else None
        )


class Part(NamedTuple):
    """An expression node: an element, group or text slot. ``marks`` track a slot through collapsing and alignment."""

    label: str
    parts: tuple["Part", ...] = ()
    optional: bool = False
    repeated: bool = False
    usage: Usage = Usage()
    marks: tuple[int, ...] = ()

    @property
    def tag(self) -> str:
        return get_tag(self.label)

    @property
    def is_slot(self) -> bool:
        return self.label in _SLOTS

    @property
    def is_prose(self) -> bool:
        """Whether the part is text content rather than a container."""
        return (
            self.is_slot
            or self.tag in _PROSE_TAGS
            or self.label == GROUP
            and any(p.is_prose for p in self.parts)
        )

    def walk(self) -> Iterator[tuple[int, "Part"]]:
        """Yield ``(depth, part)`` for this part and its descendants in document order."""
        stack = [(0, self)]
        while stack:
            depth, part = stack.pop()
            yield depth, part
            stack += ((depth + 1, child) for child in reversed(part.parts))

    def slots(self) -> Iterator["Part"]:
        """Iterate over the text slots in document order."""
        return (part for _, part in self.walk() if part.is_slot)

    def members(self) -> Iterator["Part"]:
        """Iterate over the child elements and slots, flattening any groups."""
        return _flatten_groups(self.parts)

    def to_json(self) -> str:
        """Serialize the expression as a flat JSON list, omitting marks."""
        records = [
            [
                part.label,
                part.optional + 2 * part.repeated,
                len(part.parts),
                *(part.usage if part.usage.blocks else ()),
            ]
            for _, part in self.walk()
        ]
        return json.dumps(records, separators=(",", ":"))

    def __str__(self) -> str:
        return _run_trampoline(_format_part(self))


_GAP_PART = Part(GAP_LABEL, optional=True)


def from_json(text: str, usages: Sequence[Usage] = ()) -> Part:
    """Deserialize the output of ``Part.to_json``, assigning ``usages`` to the slots in document order."""
    stack, usages = [], list(usages)
    for label, flags, num_children, *usage_fields in reversed(json.loads(text)):
        usage = usages.pop() if usages and label in _SLOTS else Usage(*usage_fields)
        stack.append(
            Part(
                label,
                tuple(stack.pop() for _ in range(num_children)),
                bool(flags & 1),
                bool(flags & 2),
                usage,
            )
        )
    return stack.pop()


def build_page_expression(tokens: Iterable[Token]) -> Part:
    """Build the expression for one page. Each slot is marked with the indices of the texts it represents."""
    open_elements: list[tuple[str, list[Part]]] = [(PAGE, [])]
    text_idx = 0
    for token in tokens:
        if token is None:
            label, parts = open_elements.pop()
            if children := _drop_redundant_gaps(parts):
                open_elements[-1][1].append(Part(label, _collapse_repeats(children)))
            elif parts or is_embed(label):
                open_elements[-1][1].append(_GAP_PART)
        elif isinstance(token, Text):
            label, parts = open_elements[-1]
            parts.append(Part(_slot_label(token, get_tag(label)), marks=(text_idx,)))
            text_idx += 1
        else:
            open_elements.append((token, []))
    return Part(PAGE, _collapse_repeats(_drop_redundant_gaps(open_elements[0][1])))


def align(known: Part, new: Part) -> Part:
    """Align two parts with the same tag and role into an expression that matches anything either one matches."""
    return _run_trampoline(_align_parts(known, new))


def merged(expressions: list[Part]) -> Part:
    """Merge expressions into one wrapper, summing their usage counts. A tree reduction avoids repeated copying."""
    if len(expressions) > 16:
        expressions = [
            merged(expressions[: len(expressions) // 2]),
            merged(expressions[len(expressions) // 2 :]),
        ]
    generalized = (
        _run_trampoline(_generalize_lists(expression)) for expression in expressions
    )
    return reduce(
        lambda known, new: _run_trampoline(_generalize_lists(align(known, new))),
        generalized,
    )


def _run_trampoline(generator: Generator) -> Part | str:
    """Run a recursive generator on an explicit stack. Each call yields its subcalls and is sent their results."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _format_part(part: Part) -> Generator:
    body = ""
    for child in part.parts:
        body += yield _format_part(child)
    if part.label[0] == "#":
        text = body if part.label in (PAGE, GROUP) else part.label
    else:
        text = f"<{part.label}>{body}</{part.tag}>"
    quantifier = ("", "?", "+", "*")[part.optional + 2 * part.repeated]
    return f"({text}){quantifier}" if quantifier else text


def _slot_label(text: Text, tag: str) -> str:
    if tag in TEXT_BLOCK_TAGS:
        return (
            COUNT
            if tag in HEADINGS and tag != "h1" and _COUNT_PATTERN.search(text.content)
            else TEXT
        )
    return LINKS if text.linked > _LINK_DENSITY_THRESHOLD * len(text.content) else TEXT


def _drop_redundant_gaps(parts: list[Part]) -> list[Part]:
    """Keep gaps only between two different containers. Elsewhere they add nothing and would hide a repetition."""
    result = []
    for previous, part in zip([None, *parts], parts):
        if part is _GAP_PART:
            continue
        if (
            previous is _GAP_PART
            and result
            and not (result[-1].is_prose or part.is_prose)
        ):
            result += (
                [_GAP_PART]
                if _structure_key(result[-1]) != _structure_key(part)
                else []
            )
        result.append(part)
    return result


def _align_parts(known: Part, new: Part) -> Generator:
    parts = []
    for left, right in _match_parts(known.parts, new.parts):
        parts.append(
            (yield _align_parts(left, right))
            if left and right
            else (left or right)._replace(optional=True)
        )
    label = known.label if known.label == new.label else unnamed(known.label)
    flags = known.optional or new.optional, known.repeated or new.repeated
    return Part(
        label,
        tuple(parts),
        *flags,
        known.usage.plus(new.usage),
        known.marks + new.marks,
    )


def _generalize_lists(part: Part) -> Generator:
    """Where many siblings share a shape, allow the parts between the first and last in any order: ``(a?b?)*``.

    The order of an article's blocks is not part of the site template, and would make the wrapper grow with every page.
    """
    parts = list(part.parts)
    indices_by_shape = defaultdict(list)
    for i, child in enumerate(parts if len(parts) > 3 else ()):
        indices_by_shape[GROUP if child.label == GROUP else _shape_key(child)].append(i)
    if frequent := [
        indices for indices in indices_by_shape.values() if len(indices) > 3
    ]:
        span = slice(
            min(idx[1] for idx in frequent), max(idx[-2] for idx in frequent) + 1
        )
        parts_by_shape = defaultdict(list)
        for child in _flatten_groups(parts[span]):
            parts_by_shape[_shape_key(child), _is_link_list(child)].append(
                child._replace(optional=True)
            )
        parts[span] = [
            Part(
                GROUP,
                tuple(map(_align_all, parts_by_shape.values())),
                optional=True,
                repeated=True,
            )
        ]
    for i, child in enumerate(parts):
        parts[i] = (yield _generalize_lists(child)) if child.parts else child
    return part._replace(parts=tuple(parts))


def _collapse_repeats(parts: list[Part]) -> tuple[Part, ...]:
    """Collapse each run of similar parts or sequences of parts into one repeated part, shortest period first."""
    while len(parts) > 1 and (
        runs := _find_shortest_period_runs(
            [(_structure_key(part), _is_link_list(part)) for part in parts]
        )
    ):
        for run in reversed(runs):
            aligned = [
                _align_all(parts[run.start + offset : run.stop : run.step])
                for offset in range(run.step)
            ]
            repeat_unit = aligned[0] if run.step == 1 else Part(GROUP, tuple(aligned))
            parts[run.start : run.stop] = [repeat_unit._replace(repeated=True)]
    return tuple(parts)


def _find_shortest_period_runs(keys: list[Hashable]) -> list[range]:
    """Find disjoint runs with the shortest period. Candidate periods are distances to a key's next occurrence."""
    last_seen = {}
    starts_by_period = defaultdict(list)
    for i, key in enumerate(keys):
        if key in last_seen:
            starts_by_period[i - last_seen[key]].append(last_seen[key])
        last_seen[key] = i
    for period, starts in sorted(starts_by_period.items()):
        runs, end = [], 0
        for start in starts:
            if start < end:
                continue
            prev_run_end = runs[-1].stop if runs else 0
            end = start
            while start > prev_run_end and keys[start - 1] == keys[start - 1 + period]:
                start -= 1
            while end + period < len(keys) and keys[end] == keys[end + period]:
                end += 1
            if end - start >= period:
                end += period - (end - start) % period
                runs.append(range(start, end, period))
        if runs:
            return runs
    return []


def _flatten_groups(parts: Iterable[Part]) -> Iterator[Part]:
    for part in parts:
        yield from _flatten_groups(part.parts) if part.label == GROUP else [part]


def _align_all(parts: list[Part]) -> Part:
    """Align all parts into one. A tree reduction avoids repeatedly copying the marks of a very long list."""
    if len(parts) > 16:
        parts = [
            _align_all(parts[: len(parts) // 2]),
            _align_all(parts[len(parts) // 2 :]),
        ]
    return reduce(align, parts)


def _structure_key(
    part: Part, depth: int = 2, spelled: Callable[[str], str] = str
) -> Hashable:
    """Return the key that two parts must share to count as repeats. Containers are also keyed by their contents."""
    if (
        not depth
        or not part.parts
        or part.tag in TEXT_BLOCK_TAGS
        or part.tag in LIST_ITEM_TAGS
    ):
        return spelled(part.label)
    return spelled(part.label), frozenset(
        _structure_key(child, depth - 1, spelled) for child in part.members()
    )


def _shape_key(part: Part) -> Hashable:
    return _structure_key(part, spelled=unnamed)


def _is_link_list(part: Part) -> bool:
    """Check for a list of only links, which must not count as a repeat of a text list."""
    return part.tag in LIST_TAGS and all(slot.label == LINKS for slot in part.slots())


def _container_key(part: Part) -> Hashable:
    """Key containers by content and structure. Text gets a unique key so chance matches cannot misalign the template."""
    is_text_only = part.is_prose or all(child.is_slot for child in part.parts)
    return object() if is_text_only else (_content_key(part), _structure_key(part))


def _content_key(part: Part) -> Hashable:
    return part.label, frozenset(
        (child.label, child.usage.constant) for child in part.members()
    )


def _label_key(part: Part) -> Hashable:
    return _structure_key(part) if part.label == GROUP else part.label


def _tag_and_role_key(part: Part) -> Hashable:
    return _shape_key(part) if part.label == GROUP else unnamed(part.label)


def _match_parts(
    known: tuple[Part, ...], new: tuple[Part, ...]
) -> Iterable[tuple[Part | None, Part | None]]:
    """Pair up the parts of two sequences in order. Unmatched parts are paired with ``None``."""
    if len(known) == len(new) and all(
        _structure_key(left) == _structure_key(right) for left, right in zip(known, new)
    ):
        return zip(known, new)
    known, new = _add_matching_groups(new, known), _add_matching_groups(known, new)
    return _match_by_keys(
        known,
        new,
        (
            _container_key,
            _content_key,
            _structure_key,
            _label_key,
            _shape_key,
            _tag_and_role_key,
        ),
    )


def _add_matching_groups(
    reference: tuple[Part, ...], parts: tuple[Part, ...]
) -> tuple[Part, ...]:
    """Group any sequence that occurs once in ``parts`` but is repeated in ``reference``, so that the two align."""
    groups = [part for part in reference if part.label == GROUP]
    existing_keys = set(map(_label_key, parts)) if groups else set()
    for group in groups:
        if _label_key(group) in existing_keys:
            continue
        group_labels = [part.label for part in group.parts]
        labels = [part.label for part in parts]
        for start in range(len(parts) - len(group_labels) + 1):
            if labels[start : (end := start + len(group_labels))] != group_labels:
                continue
            candidate = Part(GROUP, parts[start:end])
            # Labels alone would mistake an article's last paragraph and the comments after it for two of its blocks.
            if not group.is_prose or _label_key(candidate) == _label_key(group):
                parts = (*parts[:start], candidate, *parts[end:])
                existing_keys.add(_label_key(candidate))
                break
    return parts


def _match_by_keys(
    known: tuple[Part, ...], new: tuple[Part, ...], key_fns: tuple
) -> Iterator[tuple[Part | None, Part | None]]:
    """Match parts on the strictest key function, then recursively match the spans between them on the looser ones."""
    if not (known and new and key_fns):
        yield from [*((part, None) for part in known), *((None, part) for part in new)]
        return
    keys = ([key_fns[0](part) for part in parts] for parts in (known, new))
    for opcode, start, end, new_start, new_end in SequenceMatcher(
        None, *keys, autojunk=False
    ).get_opcodes():
        left = known[start:end]
        right = new[new_start:new_end]
        yield from (
            zip(left, right)
            if opcode == "equal"
            else _match_by_keys(left, right, key_fns[1:])
        )
