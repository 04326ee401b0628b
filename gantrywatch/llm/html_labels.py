"""HTML element labels such as ``div:comments.thread``: a tag, an optional role inferred from attributes, and a name.

A class or id *declares* a role if it contains only role and layout keywords, as in 'share-bar'. A keyword mixed with
other words, as in 'market-share', only *hints* that the element may be boilerplate, leaving the decision to the site's
wrapper.
"""

import re
from functools import lru_cache

UNWANTED = "unwanted"
COMMENTS = "comments"
HEADER = "header"
AROUND = "around"
HINTED = "hinted"
STORY = "story"

# Standard HTML tag names.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_EMBED_TAGS = frozenset("aside figure form".split())

# Keywords that sites use to name ads, comments, other boilerplate and the article itself.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup recommended related share sharing
    sidebar signup social subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Keywords that only describe an element's position or layout.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    """area articles bar block body bottom box buttons col column container content form global icons inner item items
    left links list main outer page panel posts primary right secondary section site slot stories text thread title top
    unit user wrap wrapper""".split()
)
_ROLE_WORDS = {
    UNWANTED: _ADVERT_WORDS,
    COMMENTS: _COMMENT_WORDS,
    AROUND: _BOILERPLATE_WORDS,
    HEADER: {"header"},
}
_ALL_ROLE_WORDS = frozenset().union(*_ROLE_WORDS.values())

_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CLASS_WORD_RE = re.compile("[A-Z]?[a-z][a-z0-9]*|[A-Z][A-Z0-9]*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Classes such as 'has-sidebar' describe an element's state, not its role.
_STATE_CLASS_RE = re.compile(
    "^(?:category|has|no|tag|with)-|^comments-(?:closed|disabled|enabled|open)$"
)


@lru_cache(maxsize=1 << 10)
def label_of(tag: str, attributes: str) -> str:
    """Build an element's label. The name is its first class, or else its id's first word, minus page-specific numbers."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }
    # Ignore heading ids, which are link anchors generated from the heading text.
    classes = attrs.get("class", "").split()
    ids = [] if tag in HEADINGS else attrs.get("id", "").split()
    descriptors = [
        *classes,
        *attrs.get("role", "").split(),
        *attrs.get("itemprop", "").split(),
    ]
    roles = {_infer_role_from_name(name, is_id=False) for name in descriptors} | {
        _infer_role_from_name(name, is_id=True) for name in ids
    }
    if (
        "hidden" in attrs
        or {"hidden", "is-hidden"} & set(classes)
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    ):
        roles.add(UNWANTED)
    role_suffix = next(
        (f":{role}" for role in (*_ROLE_WORDS, HINTED, STORY) if role in roles), ""
    )
    words = (
        _CLASS_WORD_RE.findall(classes[0])
        if classes
        else _WORD_RE.findall(" ".join(ids))[:1]
    )
    return f"{tag}{role_suffix}.{'-'.join(words).lower()}".rstrip(".")


def unnamed(label: str) -> str:
    """Strip the name from a label, leaving the tag and role, which have low cardinality even if names do not."""
    return label.partition(".")[0]


def get_tag(label: str) -> str:
    """Return the tag of a label."""
    return unnamed(label).partition(":")[0]


def get_role(label: str) -> str:
    """Return the role of a label, or '' if it has none."""
    return unnamed(label).partition(":")[2]


def is_embed(label: str) -> bool:
    """Check whether an element is of a kind typically embedded in article text, such as an ad or a figure."""
    return get_role(label) == UNWANTED or get_tag(label) in _EMBED_TAGS


def _infer_role_from_name(name: str, is_id: bool) -> str | None:
    tokens = [word.lower() for word in _WORD_RE.findall(name)]
    words = set() if _STATE_CLASS_RE.search("-".join(tokens)) else set(tokens)
    role = next(
        (role for role, keywords in _ROLE_WORDS.items() if words & keywords), None
    )
    if role is None:
        return STORY if words & _ARTICLE_WORDS else None
    has_only_keywords = words <= _ALL_ROLE_WORDS | _LAYOUT_WORDS
    return role if has_only_keywords or role == UNWANTED and not is_id else HINTED
