"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks of text at its block-level tags. The first pass decides
clear cases by link density, length and the share of stop words, and by markup that
names its purpose (``nav``, ``aside``, ``class="ad"``, ...). Short blocks stay open;
in the second pass they take the label of the nearest decided neighbour. An
``article`` or ``main`` element speaks for its blocks, but doesn't decide alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from dwelltide.llm.blocks import slices

#: Frequent function words: English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish and
#: Danish, Polish, Czech, Russian, Ukrainian, Romanian, Hungarian, Finnish, Turkish, Indonesian,
#: Vietnamese, Greek, Arabic and Hindi.
STOP_WORDS = frozenset("""
a and are as at be by for from has he in is it of on or that the this to was were which with you
aber als am auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui sur un une
con como del el en es la las lo los más no para pero por que se sin su un una y
al che ci da dal della delle di gli i il in le ma nel nella non per più si sono una è
ao as com da das do dos e em foi mais mas na nas no não nos o os ou pela pelo que seu sua um uma à é
aan dat de een het hij ik maar met niet nog om ook op te van voor was wordt ze zijn
att av den det en ett för har i inte jag med och om på som till var af at der er et ikke og til
ale był była być dla do i jak jest już nie o od po przez się są tak to w z za ze że
ale byl bylo jako je jsem jsou k na o pro při s se u v ve za že
а без был была было быть в во все для до его ее из и или их к как который мы на не но о он она они от по
при с так то у что это я
але або в він для до з за й і їх та не про під це що як
a au care ce cu de din este fi la mai nu o pe pentru sau și sunt un
a az csak de egy el és ez hogy is meg mint nem volt
ei että hän ja joka kun mutta myös ne oli on ovat se sekä tai
bir bu çok da daha de değil gibi ile için ne olan olarak ve
adalah akan dan dari dengan di ini itu ke pada tidak untuk yang
các cho có của để được không là một những này trong và với
από για δεν είναι η και με να ο οι που σε στην στο τα την της το του των
أن إلى التي الذي على عن في كان لا ما مع من هذا هذه و
एक और का कि की के को था थी ने पर में यह से हैं है हो
""".split())
#: Elements whose text is never shown or never part of an article.
HIDDEN = frozenset("""
button canvas datalist dialog footer head iframe map menu nav noscript object select svg template
aside
""".split())
INLINE = frozenset("""
a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role attributes that speak against a part being article text.
PURPOSES = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies discussion disqus footer masthead menu modal nav navbar navigation
newsletter notice notices outbrain pagination popup promo promoted related replies reply respond
share sharing sidebar signup social sponsor sponsored subscribe subscription taboola widget
""".split())
#: Those of parts that are prose, but written by readers.
READERS = frozenset("comment comments discussion disqus replies reply respond".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|xmp)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Letters of scripts that put no blanks between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
INVISIBLE = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)

LONG_WORDS = 12
MAX_LINK_SHARE = 0.5
MAX_LINKS = 2
MIN_STOP_SHARE = 0.08
#: How many times the page's other text a part must hold in prose to outweigh its name: one
#: with further words in it (``has-sidebar``), and a plain one (``sidebar``) or one of readers' texts.
VAGUE_NAME, PLAIN_NAME = 3, 20
#: Words that the other text counts as at least, against a plain name.
LEAST_OTHER = 5


@dataclass
class Block:
    """Text between two block-level tags, with what the rules need to know of it.

    ``names`` are the classes, ids and roles around the block that hold one of
    ``PURPOSES``. ``part`` numbers the outermost ``article`` or ``main`` element around
    it; it is 0 outside of them.
    """

    text: str
    link_share: float
    links: int
    barred: bool
    names: frozenset[str]
    part: int


def _purpose_names(attributes: str) -> frozenset[str]:
    return frozenset(name for m in ATTRIBUTE.finditer(attributes)
                     for name in (m[1] or m[2] or m[3] or "").lower().split()
                     if not PURPOSES.isdisjoint(re.split(r"[^a-z]+", name)))


def page_blocks(html: str) -> list[Block]:
    """Cut a page into its non-empty blocks, in page order.

    Missing end tags are tolerated: an end tag closes what was opened inside its
    element, and a new paragraph or list item closes the one before it.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, bool, frozenset[str], int]] = [("", False, frozenset(), 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, links, in_link, breaks, at, landmarks = 0, 0, False, 0, 0, 0

    def flush() -> None:
        nonlocal linked, links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(1.0, linked / len(text)), links, *stack[-1][1:]))
        parts.clear()
        linked = links = 0

    def add(text: str) -> None:
        nonlocal linked, breaks
        if text:
            parts.append(text)
            breaks = breaks if text.isspace() else 0
            linked += len(text) if in_link else 0

    def close(tag: str) -> None:
        while opened[tag]:
            name = stack.pop()[0]
            opened[name] -= 1
            if name == tag:
                break

    for match in MARKUP.finditer(html):
        add(html[at:match.start()])
        at = match.end()
        if not match[3]:
            continue
        tag, attributes = match[3].lower(), match[4]
        if tag == "a":
            in_link = not match[2]
            links += in_link
        if tag == "br":
            breaks += 1
            parts.append(" ")
        if tag in INLINE and breaks < 2:
            other = tag in ("span", "a", "label") and not match[2] and attributes and (
                INVISIBLE.search(attributes) or _purpose_names(attributes))
            if not other and not (match[2] and opened[tag]):
                continue
        flush()
        breaks = 0
        if match[2]:
            close(tag)
        elif tag not in VOID:
            if stack[-1][0] == "p" or tag == "li" == stack[-1][0]:
                close(stack[-1][0])
            _, barred, names, part = stack[-1]
            barred = barred or tag in HIDDEN or (tag == "header" and not part)
            if attributes and tag not in ("html", "body", "main"):
                barred = barred or bool(INVISIBLE.search(attributes))
                names |= _purpose_names(attributes)
            if tag == "form":  # some systems put one around the whole page
                names |= {"form"}
            if not part and tag in ("article", "main"):
                landmarks += 1
                part = landmarks
            stack.append((tag, barred, names, part))
            opened[tag] += 1
    add(html[at:])
    flush()
    return blocks


def _link_list(blocks: list[Block], i: int) -> bool:
    """Whether a block is mostly links and not a single linked line of an article."""
    b = blocks[i]
    if b.link_share <= MAX_LINK_SHARE:
        return False
    return not b.part or b.links > MAX_LINKS or any(
        n.link_share > MAX_LINK_SHARE and (n.part, n.barred, n.names) == (b.part, b.barred, b.names)
        for n in blocks[max(0, i - 1):i] + blocks[i + 1:i + 2])


def _is_plain(name: str) -> bool:
    words = set(filter(None, re.split(r"[^a-z]+", name)))
    return words <= PURPOSES or not words.isdisjoint(READERS)


def _outweighed(blocks: list[Block], prose: list[int], other: list[int]) -> set[str]:
    """Names that don't count against their parts, given the words of prose in each
    block and those that count as text of the page against other parts.

    A part that holds nearly all prose of a page is the article or goes around it,
    whatever its name (``has-sidebar``, ``text-widget``). The largest are tried first,
    and plain names last, each against the text that is free by then.
    """
    held: Counter[str] = Counter()
    for b, n in zip(blocks, prose):
        held.update(dict.fromkeys(b.names, n))
    out: set[str] = set()
    plain = {name: _is_plain(name) for name in held}
    free = sum(n for b, n in zip(blocks, other) if not b.names)
    for name in sorted(held, key=lambda name: (plain[name], -held[name], name)):
        if held[name] > (PLAIN_NAME * max(free, LEAST_OTHER) if plain[name] else VAGUE_NAME * free):
            out.add(name)
            free = sum(n for b, n in zip(blocks, other) if b.names <= out)
    return out


def _first_pass(blocks: list[Block]) -> tuple[list[bool | None], list[bool]]:
    """Labels of the clear cases (in, out, or None for blocks that stay open), and
    which blocks are out because of their markup."""
    lists = [_link_list(blocks, i) for i in range(len(blocks))]
    long, prose, inside = [0] * len(blocks), [0] * len(blocks), [0] * len(blocks)
    for i, b in enumerate(blocks):
        words = b.text.lower().split()
        size = len(words) + (0 if b.text.isascii() else len(UNSPACED.findall(b.text)) // 2)
        if b.barred or lists[i]:
            continue
        inside[i] = size if b.part else 0
        if size >= LONG_WORDS:
            long[i] = size
            if sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words):
                prose[i] = size
    if 4 * sum(prose) < sum(long):  # the page's language is not among those of the stop words
        prose = long
    outweighed = _outweighed(blocks, prose, [max(p, n) for p, n in zip(prose, inside)])
    barred = [b.barred or not b.names <= outweighed for b in blocks]
    free = [0 if out else p for p, out in zip(prose, barred)]
    beside = 2 * sum(p for b, p in zip(blocks, free) if b.part) > sum(free)  # most prose is in article elements
    return [False if out or links else (None if beside and not b.part else True) if p else False if n and not b.part else None
            for b, out, links, p, n in zip(blocks, barred, lists, prose, long)], barred


def classify(blocks: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text.

    Lists of links are out, and so is what its markup names as something else. A long
    block is in if enough of its words are stop words; where hardly any text of a page has
    them, its language is unknown and length decides. Beside an ``article`` or ``main``
    element with most of the page's prose it stays open, as notices, adverts and readers'
    comments are prose too. If a long block has too few stop words, it
    is out, but stays open inside an ``article`` or ``main`` element, as tables and
    listings do there. Open blocks follow the nearest decided block on their side of
    such an element's border; between two as near they are in. Inside the element,
    parts barred by their markup say nothing about the blocks around them. On a page
    without any long block that is in, all open blocks inside the element are in, and
    so are others with no decided one to follow.
    """
    labels, barred = _first_pass(blocks)
    alone = True not in labels
    nearest = [(len(blocks) + 1, not alone)] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in order:
            part = blocks[i].part
            if labels[i] is not None and not (part and barred[i]):
                last[part] = i
            if part in last and not (part and alone):
                nearest[i] = min(nearest[i], (abs(i - last[part]), not labels[last[part]]))
    return [not out if label is None else label for label, (_, out) in zip(labels, nearest)]


def main_text(html: str) -> str:
    """The main text of one page, its blocks joined by line feeds."""
    blocks = page_blocks(html)
    return "\n".join(b.text for b, keep in zip(blocks, classify(blocks)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row's whole ``html``; a page
    that is null, empty or without main text gives an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "html"):
                yield pa.RecordBatch.from_arrays(
                    [block.column("page_id"), block.column("url"),
                     pa.array([main_text(h or "") for h in block.column("html").to_pylist()], pa.string())],
                    names=["page_id", "url", "text"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {page_id}, url string, text string")
