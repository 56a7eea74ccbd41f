"""Main text of web pages: boosted trees over elements, decoded from the top down.

Every element gets log-odds of belonging to the article from the density of
its subtree, the words of its attributes, its depth and its siblings. A page
is then read as a whole: an article begins at some elements, parts of it may
be cut out again, and below a cut nothing returns. Of all such readings the
most likely one is taken, so no element contradicts the ones around it.

The trees learn from pages that mark their article themselves (article or main
elements). So that they also know pages that don't, the parts of those pages
are laid out anew with other markup, as sites do: paragraphs as plain div elements,
lists, tables, quotes and captions, and containers without a name. If no page
marks its article, paragraphs of all pages are laid out so.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import boosting
from tripwright.llm.dom import INLINE, TEXT_PARTS, UNSEEN, Page, parse

#: Pages that the trees are fitted on, at most.
MAX_PAGES = 300
#: New layouts made of each.
LAYOUTS = 4
#: Attribute words used as features, at most, and in how many elements each must occur.
MAX_TOKENS, MIN_ELEMENTS = 120, 8

#: Features that are numbers.
NUMBERS = 12

#: Markup around an article and around everything else, as sites write it.
ARTICLE_MARKUP = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'div class="entry-content"',
                  'div class="article-text"', 'section class="story"', 'div itemprop="articleBody"', 'div class="text"', "div", "section")
OTHER_MARKUP = {
    "links": ("nav", 'div class="menu"', 'div id="navigation"', 'ul class="navbar"', 'div class="breadcrumb"', 'div class="related links"',
              'div class="share social"', 'div class="tags"'),
    "short": ("header", "footer", "aside", 'div class="header"', 'div id="footer"', 'div class="ad"', 'div class="advert banner"',
              'div class="sponsored promo"', 'div class="cookie-notice"', 'div class="notice alert"', 'div class="newsletter subscribe"',
              'div class="copyright"', 'div class="sidebar widget"', 'div class="popup modal"'),
    "long": ("aside", 'div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="sidebar"', 'div class="comment reply"',
             'div id="disqus_thread"'),
}
#: Of these, the ones that also occur inside articles.
INSIDE = ("aside", 'div class="ad"', 'div class="advert banner"', 'div class="sponsored promo"', 'div class="share social"', 'div class="related links"')


@dataclass
class PageModel:
    tokens: dict[str, int]
    trees: boosting.Trees


def features(page: Page, tokens: dict[str, int]) -> np.ndarray:
    """One row for each element: numbers of its subtree, its place, and the attribute words it has."""
    elements = page.elements
    n = len(elements)
    own = np.zeros((n, 6))  # characters, characters in links, sentence marks, elements, headlines, paragraphs
    own[:, 3] = 1
    own[:, 4] = [e.tag in ("h1", "h2", "h3") for e in elements]
    own[:, 5] = [e.tag == "p" for e in elements]
    linked = [False] * n
    for i, e in enumerate(elements[1:], 1):
        linked[i] = e.tag == "a" or linked[e.parent]
    for i, text in page.texts:
        if i >= 0 and elements[i].tag not in UNSEEN:
            own[i, 0] += len(text)
            own[i, 1] += len(text) * linked[i]
            own[i, 2] += text.count(". ") + text.count(", ") + text.endswith(".")
    for i in range(n - 1, 0, -1):
        own[elements[i].parent] += own[i]
    x = np.zeros((n, NUMBERS + len(tokens)))
    parents = np.array([max(e.parent, 0) for e in elements])
    siblings = np.array([len(e.children) for e in elements])
    chars = own[:, 0]
    x[:, 0] = np.log1p(chars)
    x[:, 1] = own[:, 1] / np.maximum(chars, 1)
    x[:, 2] = own[:, 2] / np.maximum(chars, 1) * 100
    x[:, 3] = np.log1p(chars / own[:, 3])
    body = next((e.depth for e in elements if e.tag == "body"), 0)  # pages may leave out what is around it
    x[:, 4] = [e.depth - body for e in elements]
    x[:, 5] = np.log1p(own[:, 3])
    x[:, 6] = siblings[parents]
    x[:, 7] = chars / np.maximum(chars[parents], 1)
    x[:, 8] = chars / max(chars[0], 1)
    x[:, 10] = np.minimum(own[:, 4], 3)
    x[:, 11] = np.log1p(own[:, 5])
    for e in elements:
        for place, child in enumerate(e.children):
            x[child, 9] = (place + 1) / len(e.children)
    for i, e in enumerate(elements):
        for token in e.tokens():
            if token in tokens:
                x[i, NUMBERS + tokens[token]] = 1
    return x


def choose(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which elements' own text is kept: the most likely reading of the page.

    An element is outside the article, in it, or cut out of it. Below an
    outside one all may follow, in the article only more of it or cuts, and
    below a cut only cuts. Paragraphs and other unnamed parts of running text
    go with what is around them. Where no element begins an article, the page
    itself is read as one.
    """
    elements = page.elements
    n = len(elements)
    odds = np.where(_decided(page), odds, 0)
    odds[[e.tag in UNSEEN for e in elements]] = -1e6
    cut = -odds.copy()
    within, outside = odds.copy(), -odds.copy()
    for i in range(n - 1, 0, -1):
        up = elements[i].parent
        cut[up] += cut[i]
        within[up] += max(within[i], cut[i])
        outside[up] += max(outside[i], within[i])
    kept = np.zeros(n, dtype=bool)
    gone = np.zeros(n, dtype=bool)
    kept[0] = all(within[i] <= outside[i] for i in range(1, n))
    for i in range(1, n):
        up = elements[i].parent
        if kept[up]:
            kept[i] = within[i] >= cut[i]
            gone[i] = not kept[i]
        elif gone[up]:
            gone[i] = True
        else:
            kept[i] = within[i] > outside[i]
    return kept


def _decided(page: Page) -> np.ndarray:
    """The elements that the trees judge: all but unnamed parts of running text, such as a div that is a paragraph."""
    elements = page.elements
    text = {i for i, part in page.texts if i >= 0 and not part.isspace()}
    return np.array([e.named() or not (e.tag in TEXT_PARTS or e.tag == "div" and i in text and all(
        elements[c].tag in INLINE for c in e.children)) for i, e in enumerate(elements)])


def render(page: Page, kept: np.ndarray) -> str:
    """The text of the kept elements: white space in a block becomes one space, blocks end with a line break."""
    blocks, parts = [], []
    for i, text in [*page.texts, (-1, "")]:
        if i < 0:
            if block := " ".join("".join(parts).split()):
                blocks.append(block)
            parts = []
        elif kept[i]:
            parts.append(text)
    return "\n".join(blocks)


def _blocks(page: Page, inside: str) -> list[str]:
    """The texts of the blocks within elements of the tags `inside`."""
    kept = np.zeros(len(page.elements), dtype=bool)
    for i, e in enumerate(page.elements):
        kept[i] = e.tag in inside.split() or (e.parent >= 0 and kept[e.parent] and e.tag not in UNSEEN)
    return render(page, kept).split("\n")


def _article(blocks: list[str], chance: random.Random) -> list[str]:
    """The elements of an article: a headline and blocks, marked up in one of the ways in which sites do it."""
    paragraph = chance.choice(("p", "p", "p", "div", "div"))
    parts = [f"<h1>{blocks[0]}</h1>"]
    for block in blocks[1:]:
        words, kind = block.split(), chance.random()
        if kind < 0.1:
            parts.append("<ul>" + "".join(f"<li>{' '.join(words[i:i + 9])}</li>" for i in range(0, len(words), 9)) + "</ul>")
        elif kind < 0.15:
            parts.append("<table>" + "".join(f"<tr><td>{' '.join(words[i:i + 4])}</td><td>{i}</td></tr>" for i in range(0, len(words), 4)) + "</table>")
        elif kind < 0.2:
            parts.append(f"<figure><img><figcaption>{' '.join(words[:12])}</figcaption></figure>")
        elif kind < 0.25:
            parts.append(f"<blockquote><{paragraph}>{block}</{paragraph}></blockquote>")
        elif kind < 0.5:
            parts.append(f"<div><{paragraph}>{block}</{paragraph}></div>")
        else:
            parts.append(f"<{paragraph}>{block}</{paragraph}>")
    if chance.random() < 0.3:  # the headline apart from the text
        parts = [f"<div>{parts[0]}</div>", f"<div>{''.join(parts[1:])}</div>"]
    return parts if chance.random() < 0.6 else [f"<div>{''.join(parts)}</div>"]


def layouts(pages: list[str], seed: int = 0) -> Iterator[tuple[Page, np.ndarray]]:
    """(page, whether each element is article) of marked pages, each in its own markup and laid out anew."""
    chance = random.Random(seed)
    escape = str.maketrans({"&": "&amp;", "<": "&lt;"})
    bodies = []
    for page in map(parse, pages):
        blocks = _blocks(page, "article main")
        if blocks != [""]:
            yield page, _marked(page, lambda e: e.tag in ("article", "main"))
        else:
            blocks = _blocks(page, "p")
        bodies.append([b.translate(escape) for b in blocks if b])
    bodies = [b for b in bodies if b]
    for body in bodies * LAYOUTS:
        body = body[:chance.choice((2, 5, len(body)))]
        words = " ".join(chance.choice(bodies)).split()

        def part(kind: str, markup: str) -> str:
            start = chance.randrange(len(words))
            if kind == "links":
                inner = "".join(f'<li><a href="#">{w}</a></li>' for w in words[start:start + chance.randint(2, 12)])
            elif kind == "short":
                inner = " ".join(words[start:start + chance.randint(2, 15)])
            else:
                inner = "".join(f"<div><p>{b}</p></div>" for b in chance.choice(bodies)[:chance.randint(1, 4)])
            return f"<{markup}>{inner}</{markup.split()[0]}>"

        def parts(most: int) -> str:
            kinds = [chance.choice(list(OTHER_MARKUP)) for _ in range(chance.randint(0, most))]
            return "".join(part(kind, chance.choice(OTHER_MARKUP[kind])) for kind in kinds)

        markup = chance.choice(ARTICLE_MARKUP)
        blocks = _article(body, chance)
        if chance.random() < 0.4:
            blocks.insert(chance.randrange(1, len(blocks) + 1), part("short", chance.choice(INSIDE)))
        article = f'<{markup} data-article="">{"".join(blocks)}</{markup.split()[0]}>'
        if chance.random() < 0.5 and all(b.startswith("<div>") for b in blocks):  # nothing around them
            article = "".join(f'<div data-article="">{b.removeprefix("<div>")}' for b in blocks)
        wrapped = chance.choice(("{}", '<div class="wrapper">{}</div>', '<div id="page"><div class="container">{}</div></div>'))
        page = parse(f"<html><body>{wrapped.format(parts(4) + article + parts(4))}</body></html>")
        yield page, _marked(page, lambda e: "data-article" in e.attributes)


def _marked(page: Page, starts) -> np.ndarray:
    """Elements from a marked one down, without parts that are not article wherever they stand."""
    other = {m for kind in OTHER_MARKUP.values() for m in kind}
    inside = np.zeros(len(page.elements), dtype=bool)
    for i, e in enumerate(page.elements):
        markup = f"{e.tag} {e.attributes.strip()}".strip()
        inside[i] = starts(e) or (e.parent >= 0 and inside[e.parent] and markup not in other)
    return inside


def fit(pages: DataFrame, max_pages: int = MAX_PAGES) -> PageModel:
    """Learn from the column html of at most `max_pages` pages, those that have an article or main element first."""
    marked = F.lower("html").rlike("<(article|main)[ >]")
    sample = pages.select("html").where("html IS NOT NULL").orderBy(F.desc(marked), F.xxhash64("html"), "html").limit(max_pages)
    return learn([r["html"] for r in sample.collect()])


def learn(pages: list[str]) -> PageModel:
    """Fit the trees on pages and on new layouts of their articles."""
    examples = list(layouts(pages))
    seen = Counter(t for page, _ in examples for e in page.elements for t in e.tokens())
    tokens = {t: i for i, (t, _) in enumerate((t, n) for t, n in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:MAX_TOKENS]
                                             if n >= MIN_ELEMENTS)}
    if not examples:  # no page has any text to learn from
        return PageModel({}, boosting.Trees(np.zeros((NUMBERS, 1)), 1.0))
    x = np.concatenate([features(page, tokens)[_decided(page)] for page, _ in examples])
    y = np.concatenate([inside[_decided(page)] for page, inside in examples])
    return PageModel(tokens, boosting.fit(x, y.astype(float)))


def extract_texts(pages: list[str | None], model: PageModel) -> list[str]:
    parsed = [parse(html) for html in pages]
    if not parsed:
        return []
    odds = model.trees.log_odds(np.concatenate([features(page, model.tokens) for page in parsed]))
    ends = np.cumsum([len(page.elements) for page in parsed])
    return [render(page, choose(page, part)) for page, part in zip(parsed, np.split(odds, ends[:-1]))]


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """`pages` with the column text: the article of the column html.

    Blocks are separated by single line breaks. A null or empty page, or one
    without an article, gets an empty text. A column text that was there is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        rows = html.tolist()
        return pd.Series([text for i in range(0, len(rows), 500) for text in extract_texts(rows[i:i + 500], shared.value)], dtype=object)

    return pages.withColumn("text", extracted("html"))
