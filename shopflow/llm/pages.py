"""The main text of web pages, without menus, adverts, comments and other page furniture.

A page is cut into blocks of text.  The first pass labels the blocks that are clear.
Long blocks with many stop words are text, and blocks made mostly of links are furniture.
Long ones with hardly any stop words are furniture too, unless the page seems to be in a
language whose stop words are not known: then they are text.  What stands inside navigation,
forms, asides and the like is never text, as readers' comments read like an article; and
nothing is furniture inside a marked article, where lists of sources are full of links.
The second pass gives every block still undecided, short ones mostly, the label of
the nearest decided block; between text and furniture, equally near, it is text, as
headings and last lines are.  Blocks of a marked article only look for neighbours there.
Where no block is clearly text, all undecided ones are.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import from_text

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it not of on or
    she that the their they this to was we were which who will with you
    au aux avec ce dans des du elle en est et il je la le les leur mais ne nous on ont ou
    par pas pour qui que sa se ses son sont sur un une vous
    als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für
    hat ich im ist mit nach nicht noch sich sie sind so über und von war wie wir zu zum zur
    al como con de del el ella ellos era es esta este fue ha la las lo los más muy no para
    pero por se sin sobre su sus también un una y
    """.split()
)
# Elements that begin and end a block.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main
    menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the text of an article.
FURNITURE = frozenset("nav footer aside menu dialog select button label legend datalist".split())
# Names of classes, ids and roles that say the same.
FURNITURE_NAMES = frozenset(
    """
    ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    contentinfo cookie cookies copyright disqus complementary dialog disclaimer footer
    login masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promoted promotion related respond search share sharing sidebar
    signup social sponsor sponsored subscribe subscription tags teaser toolbar widget
    """.split()
)
# What may follow such a name in a longer one, as in comment-list, but not in comment-culture.
PARTS = frozenset(
    """
    area bar block body bottom box btn button buttons center col column container content count
    desktop entry field fixed form group head header inner icons item items left line link links
    list mobile nav outer overlay page panel row right rail section side text thread title top
    wrap wrapper zone
    """.split()
)
# Long blocks are at least so many characters; stop words are many or few from these shares on.
LONG = 140
MANY_STOP_WORDS, FEW_STOP_WORDS = 0.25, 0.10
MANY_LINKS = 0.5  # share of the characters

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?:svg|math)(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>
      | <(?P<raw>script|style|noscript|template|svg|math|iframe|object|canvas|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+(?:>|\Z)
      | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | </?[a-z][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MAIN = re.compile(r"""\brole\s*=\s*["']?main\b|\bitemprop\s*=\s*["']?articlebody\b""", re.I)


@dataclass
class Block:
    place: str  # "article", "furniture" or "page"
    parts: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _names_furniture(value: str) -> bool:
    """Whether a class, id or role says that an element is no text."""
    first, *others = re.split("[-_]+", value)
    return value in FURNITURE_NAMES or first in FURNITURE_NAMES and all(
        part in PARTS or part in FURNITURE_NAMES or part.isdigit() or not part for part in others
    )


def _place(name: str, attributes: str, outer: str, final: bool) -> tuple[str, bool]:
    """Where the content of an element stands, and whether inner elements can't change that.
    Only the main part of a page may stand inside a form or an element named like furniture."""
    if final:
        return outer, True
    if name in FURNITURE or name == "header" and outer != "article":
        return "furniture", True
    values = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split() if attributes else ()
    named = any(map(_names_furniture, values))
    if name in ("html", "body"):
        return outer, False
    if named or name == "form":
        return "furniture", any(v.startswith(("comment", "related", "disqus", "respond")) for v in values)
    if name in ("article", "main") or _MAIN.search(attributes):
        return "article", False
    return outer, False


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, those without text left out."""
    found = [Block("page")]
    stack: list[tuple[str, str, bool]] = []  # open elements, with the place of their content
    depth: Counter = Counter()
    at = 0

    def add(text: str) -> None:
        if text:
            plain = unescape(text)
            found[-1].parts.append(plain)
            if depth["a"]:
                found[-1].linked += len("".join(plain.split()))

    for tag in _TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            found[-1].parts.append(" ")
        if not name or name in EMPTY and name != "hr":
            continue
        if tag["close"]:
            if depth[name]:
                while True:
                    last = stack.pop()[0]
                    depth[last] -= 1
                    if last == name:
                        break
        elif name != "hr":
            outer, final = stack[-1][1:] if stack else ("page", False)
            stack.append((name, *_place(name, tag["attributes"], outer, final)))
            depth[name] += 1
        place = stack[-1][1] if stack else "page"
        if name in BLOCKS or place != found[-1].place:
            found.append(Block(place))
    add(html[at:])
    return [block for block in found if block.text]


def _decided(page: list[Block]) -> list[bool | None]:
    """Whether each block is text, or None where that is not clear by itself."""
    labels: list[bool | None] = []
    many, few = 0, []  # characters of long blocks with many stop words; which long blocks have few
    for block in page:
        text, label = block.text, None
        if block.place == "furniture":
            label = False
        elif block.linked > MANY_LINKS * len(text.replace(" ", "")):
            label = None if block.place == "article" else False
        elif len(text) >= LONG:
            words = text.lower().split()
            share = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
            if share >= MANY_STOP_WORDS:
                label = True
                many += len(text)
            elif share < FEW_STOP_WORDS and block.place == "page":
                few.append(len(labels))
        labels.append(label)
    # Few stop words tell furniture only beside an article, or on a page mostly in a known language.
    known = any(block.place == "article" for block in page) or many > sum(len(page[k].text) for k in few)
    for k in few:
        labels[k] = not known
    # Neighbours of an undecided block in an article can only be text.
    labels = [True if label is None and block.place == "article" else label for label, block in zip(labels, page, strict=True)]
    return labels if True in labels else [label is None for label in labels]


def main_text(html: str) -> str:
    """The text of a page's article, one line per block."""
    page = blocks(html)
    labels = _decided(page)
    far = len(page) + 1
    before, last = [], (far, True)
    for label in labels:
        last = (0, label) if label is not None else (last[0] + 1, last[1])
        before.append(last)
    lines, following = [], (far, True)
    for block, label, previous in zip(reversed(page), reversed(labels), reversed(before), strict=True):
        following = (0, label) if label is not None else (following[0] + 1, following[1])
        nearer = min(previous[0], following[0])
        if (nearer, True) in (previous, following):
            lines.append(block.text)
    return "\n".join(reversed(lines))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``, and ``n_chars``,
    its length in characters.  Null and empty pages have an empty text.  Existing
    columns with these names are replaced."""
    made = from_text(F.col(html), "text: string", lambda: lambda raw: [(main_text(page.decode()),) for page in raw])
    found = pages.withColumn("_found", made)
    text = F.col("_found.text")
    return found.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).drop("_found")
