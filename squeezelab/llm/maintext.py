"""Main text of web pages by a tree-structured graphical model over the DOM.

Every element of a page is a node that is either content or not. What the element is and holds gives it
a potential, and each parent-child pair has one for their labels together. Sum-product messages, upward
from the leaves and then downward from the root, give the exact marginal probability that an element is
content. Text blocks under content elements form the main text.

The potentials are relative frequencies over labelled pages. Pages label themselves: where a page marks
its main text with an `article` or `main` element, that is the label. In every second training page the
marking element is read as a plain `div`, so the model also learns to do without it.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squeezelab.llm.textarrays import portions

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript iframe object svg textarea select title head".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: Elements that stand for page furniture, and words in `class`, `id` or `role` that do.
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button".split())
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|comments?|"
    r"replies|reply|disqus|cookies?|consent|notice|alert|popup|modal|subscribe|newsletter|signup|login|share|social|related|"
    r"recommend\w*|widget|toolbar|complementary|contentinfo|navigation|search)(?:$|[\s_-])"
)
CONTENT_WORDS = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|story|entry|body|text)(?:$|[\s_-])")

#: Comments, declarations and tags. Only a closed value after an equals sign can hide the end of a tag.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that an opening tag of the same kind ends.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Page:
    """Elements in document order (parents first) and the text pieces with the element that holds each.

    A piece `None` is the place of an element that ends the block before it.
    """

    tags: list[str] = field(default_factory=lambda: ["#page"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Elements and visible text of a page. Unclosed, misnested and cut-off markup is read leniently."""
    page, stack, at = Page(), [0], 0
    while at < len(source):
        found = TOKEN.search(source, at)
        end = found.start() if found else len(source)
        if end > at:
            page.texts.append((stack[-1], html.unescape(source[at:end])))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if page.tags[stack[depth]] == tag:
                    del stack[depth:]
                    break
            continue
        if tag == "br":
            page.texts.append((stack[-1], " "))
            continue
        if tag in HIDDEN and tag != "head":
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = close.end() if close else len(source)
            continue
        if tag not in INLINE:
            ends = CLOSES.get(tag, {"p"} if tag not in VOID else set())
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = page.tags[stack[depth]]
                if open_tag in ends:
                    del stack[depth:]
                    break
                if open_tag not in INLINE:
                    break
            page.texts.append((stack[-1], None))
        page.tags.append(tag)
        page.names.append(" ".join("".join(m) for m in NAMED.findall(found[3])).lower())
        page.parents.append(stack[-1])
        if tag not in VOID and not found[3].rstrip().endswith("/"):
            stack.append(len(page.tags) - 1)
    return page


def features(page: Page, masked: bool = False) -> list[tuple[str, ...]]:
    """What is seen of each element: its kind, how its names speak, and its text and links.

    `masked` reads `article` and `main` as plain containers. Nothing is seen of empty elements and of those inside a line
    of text, whose links count for the block: they leave the judgement to their parents and children.
    """
    size, linked = [0] * len(page.tags), [0] * len(page.tags)
    for node, text in page.texts:
        size[node] += len(text or "")
    for node in range(len(page.tags) - 1, 0, -1):
        up = page.parents[node]
        if page.tags[node] == "a":
            linked[node] = size[node]
        size[up] += size[node]
        linked[up] += linked[node]
    out = []
    for tag, name, n, links in zip(page.tags, page.names, size, linked):
        if out and (not n or tag in INLINE):
            out.append(())
            continue
        if tag in FURNITURE_TAGS:
            kind = "furniture"
        elif tag in ("article", "main"):
            kind = "box" if masked else "marked"
        elif tag in ("p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6"):
            kind = "prose"
        else:
            kind = "box"
        speaks = "furniture" if FURNITURE_WORDS.search(name) else "content" if CONTENT_WORDS.search(name) else "none"
        out.append((f"kind {kind}", f"names {speaks}", f"links {min(4 * links // max(n, 1), 3)}", f"size {min(max(n, 1).bit_length() // 3, 4)}"))
    return out


def is_furniture(tag: str, name: str) -> bool:
    return tag in FURNITURE_TAGS or bool(FURNITURE_WORDS.search(name))


def labels(page: Page) -> list[int] | None:
    """1 for elements at or under the page's `article` or `main` outside of its furniture, else 0; None without one."""
    out = [0]
    for tag, name, up in zip(page.tags[1:], page.names[1:], page.parents[1:]):
        out.append(int((out[up] or tag in ("article", "main")) and not is_furniture(tag, name)))
    return out if any(out) else None


def relations(page: Page) -> list[str]:
    """How each element hangs on its parent: "furniture" inside of page furniture, else "plain"."""
    out, inside = ["plain"], [False]
    for tag, name, up in zip(page.tags[1:], page.names[1:], page.parents[1:]):
        out.append("furniture" if inside[up] else "plain")
        inside.append(inside[up] or is_furniture(tag, name))
    return out


def fit_page_model(pages: DataFrame) -> dict[str, list[float]]:
    """Learn the potentials from all `pages` (`page_id`, `html`) that mark their main text.

    Returns log-potentials: per feature one for each label, and per kind and label of the parent one for
    each child's label. Much that is rare in the labelled pages is common elsewhere, such as prose in page
    furniture, furniture inside the main text, and tables or links in it. The frequencies are therefore mixed with a
    tenth of equal shares, so that the rest of the evidence can outvote them. The pages are counted where they lie; a few
    dozen sums reach the driver.

    Raises ValueError if there are pages but none of them marks its main text; a model learned from other
    pages can be used for those.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[tuple[str, int], int] = {}
            for number, source in zip(frame["page_id"], frame["html"]):
                page = parse(source)
                truth = labels(page)
                if truth is None:
                    continue
                seen_here = features(page, masked=bool(int(number) % 2))
                for node, (own, kind, up) in enumerate(zip(seen_here, relations(page), page.parents)):
                    if not own:
                        continue
                    for key in (*own, f"under {kind} {truth[up]}" if up >= 0 else "page"):
                        seen[key, truth[node]] = seen.get((key, truth[node]), 0) + 1
            yield pd.DataFrame([(k, v, n) for (k, v), n in seen.items()], columns=["key", "label", "n"])

    usable = pages.where("html IS NOT NULL AND page_id IS NOT NULL").select("page_id", "html")
    sums = usable.mapInPandas(count, "key string, label int, n long").groupBy("key", "label").agg(F.sum("n")).collect()
    if not sums and not usable.isEmpty():
        raise ValueError("no page marks its main text by an article or main element")
    # The labels exclude furniture from content by rule, so its count there starts from next to nothing.
    counts: dict[str, list[float]] = {}
    for key, label, n in sums:
        counts.setdefault(key, [1.0, 1e-3 if "furniture" in key else 1.0])[label] += n
    model = {}
    for group in ("kind", "names", "links", "size"):
        own = {k: v for k, v in counts.items() if k.startswith(f"{group} ")}
        total = np.sum(list(own.values()), axis=0) if own else np.ones(2)
        for key, v in own.items():
            # A marked element is content and furniture is none, however many there are; everything else may be met anywhere.
            mixed = np.array([0.0 if key == "kind marked" else 0.1, 0.0 if "furniture" in key else 0.1])
            model[key] = np.log((1 - mixed) * v / total + mixed / len(own)).tolist()
    for key in (*(f"under {kind} {label}" for kind in ("plain", "furniture") for label in (0, 1)), "page"):
        v = np.array(counts.get(key, [1.0, 1.0]))
        mixed = 0.1 if key == "under plain 1" else 0.0
        model[key] = np.log((1 - mixed) * v / v.sum() + mixed / 2).tolist()
    return model


def marginals(page: Page, model: dict[str, list[float]]) -> list[float]:
    """Probability that each element is content, by messages up to the root and down again."""
    unseen, n = (0.0, 0.0), len(page.tags)
    own = [[sum(model.get(k, unseen)[v] for k in seen) for v in (0, 1)] for seen in features(page)]
    own[0] = [a + b for a, b in zip(own[0], model["page"])]
    pair = {kind: [model[f"under {kind} {label}"] for label in (0, 1)] for kind in ("plain", "furniture")}
    pairs = [pair[kind] for kind in relations(page)]
    up = [(0.0, 0.0)] * n
    for node in range(n - 1, 0, -1):
        a, b = own[node]
        up[node] = tuple(_log_sum(under[0] + a, under[1] + b) for under in pairs[node])
        parent = own[page.parents[node]]
        parent[0] += up[node][0]
        parent[1] += up[node][1]
    belief = own
    for node in range(1, n):
        rest = [belief[page.parents[node]][v] - up[node][v] for v in (0, 1)]
        top, (if_not, if_content) = max(rest), pairs[node]
        belief[node] = [
            belief[node][v] + _log_sum(if_not[v] + rest[0] - top, if_content[v] + rest[1] - top) for v in (0, 1)
        ]
    return [1 / (1 + math.exp(min(b[0] - b[1], 700.0))) for b in belief]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def main_text(source: str | None, model: dict[str, list[float]]) -> str:
    """The blocks of content text in page order, two newlines between them; empty if there is none.

    What stands inside a content element is content too unless it is page furniture: a caption, a table cell or a
    line of links says too little about itself to be judged alone.
    """
    page = parse(source or "")
    content = [p > 0.5 for p in marginals(page, model)]
    for node in range(1, len(page.tags)):
        if content[page.parents[node]] and not is_furniture(page.tags[node], page.names[node]):
            content[node] = True
    home = [0] * len(page.tags)
    for node in range(1, len(page.tags)):
        home[node] = home[page.parents[node]] if page.tags[node] in INLINE else node
    blocks: list[list[str]] = []
    last = -1
    for node, text in page.texts:
        if text is None:
            last = -1
            continue
        if content[home[node]]:
            if home[node] != last:
                blocks.append([])
            blocks[-1].append(text)
        last = home[node]
    joined = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(b for b in joined if b)


def extract_main_text(pages: DataFrame, model: dict[str, list[float]]) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` of every row of `pages`; a null or empty page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "html"):
                texts = [main_text(source.as_py(), model) for source in part.column("html")]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
