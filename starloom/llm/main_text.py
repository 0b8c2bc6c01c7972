"""Extract the article of web pages by agreeing on one container path per host.

Pages of a host share templates. Every page scores its containers by the running text in
them and votes for the best one's path, written as tags with their classes and without
numbers. Spark adds up the votes per host, and each page is then extracted again from the
path that won. A page that lacks that path keeps its own best container.

Parts beside the article go by their element (such as ``nav``), by a class or role that
names nothing but such a part, or, if a name only mentions one, because their text is
mostly links. Ids are often made from headings, so an id alone counts only for the latter.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>=]++|=)*+)>", re.S)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea button".split())
_RAW = frozenset("script style textarea noscript template iframe".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr ul ol dl table tbody thead tfoot caption figcaption hr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OTHER_PARTS = frozenset("nav footer aside form menu dialog".split())
#: Open elements that a new one closes, and the elements across which it closes none.
_CLOSES = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_CLOSES_PARAGRAPH = (("p",), ("table", "td", "th"))
#: Words that name a part of the page beside its article.
_PART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion related reply replies respond responses share sharing "
    "sidebar social sponsor sponsored subscribe subscription toolbar widget complementary contentinfo search discussion alert".split()
)
#: Words that say where or in what shape a part stands, not what it is about.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons card column container content form global group header icons inner item items left links list main page panel "
    "post posts primary reader readers right row secondary section signup site slot text thread title top unit user wrap wrapper".split()
)
#: Ids that no heading of an article gives.
_PART_IDS = frozenset("comments commentlist disqus_thread respond sidebar footer masthead navbar cookie-notice cookie-banner".split())

#: Characters of running text that make a sentence rather than a caption or a notice.
_SENTENCE = 40


def _words(name: str) -> list[str]:
    return [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()) if w]


def _label(tag: str, attributes: str) -> tuple[str, int]:
    """The element's part of a path, and whether its names say that it stands beside the
    article: 2 if they do, 1 if they mention such a part, else 0."""
    if not attributes or tag in _HEADINGS:
        return tag, 0
    names, aside = set(), 0
    for kind, *values in _ATTRIBUTE.findall(attributes):
        value = next(filter(None, values), "")
        for name in value.split():
            words = set(_words(name))
            if kind.lower() == "class":
                names |= words
            if not _PART_WORDS.isdisjoint(words):
                certain = name.lower() in _PART_IDS if kind.lower() == "id" else words <= _PART_WORDS | _LAYOUT_WORDS
                aside = max(aside, 1 + certain)
    return ".".join([tag, *sorted(names)]), aside


class Page:
    """The running text of a page as blocks in page order, within a tree of containers.

    Markup, hidden elements and the parts beside an article are left out. Character
    references are decoded, and white space within a block becomes one space. Containers
    with the same path are one. Time and memory grow with the page, however deep it nests.
    """

    def __init__(self, source: str):
        #: Label and parent of each container; number 0 is the page itself.
        self.labels, self.parents = [""], [-1]
        self.inner: dict[tuple[int, str], int] = {}
        #: Container, text and characters in links of each block.
        self.blocks: list[tuple[int, str, int]] = []
        self._read(source)

    def _container(self, parent: int, label: str) -> int:
        found = self.inner.setdefault((parent, label), len(self.labels))
        if found == len(self.labels):
            self.labels.append(label)
            self.parents.append(parent)
        return found

    def _read(self, source: str) -> None:
        # Of each open element: tag, whether it hides its text, its container and its part.
        stack: list[tuple[str, bool, int, int]] = []
        places: dict[str, list[int]] = defaultdict(list)
        containers: list[int] = []
        parts: list[tuple[int, bool]] = [(-1, True)]
        found_blocks: list[tuple[tuple[int, str, int], int, bool]] = []
        buffer: list[str] = []
        at = links = skipped = 0
        last_tag = source.rfind(">") + 1

        def close_block() -> None:
            nonlocal links
            text = " ".join(html.unescape("".join(buffer)).split())
            if text:
                _, _, container, part = stack[-1] if stack else ("", False, 0, 0)
                found_blocks.append(((container, text, min(links, len(text))), part, bool(places["h1"] or places["main"])))
            buffer.clear()
            links = 0

        def pop_to(depth: int) -> None:
            nonlocal skipped
            while len(stack) > depth:
                tag, hidden, *_ = stack.pop()
                places[tag].pop()
                skipped -= hidden
                if containers and containers[-1] == len(stack):
                    containers.pop()

        def last(tags: tuple[str, ...]) -> int:
            return max((places[t][-1] for t in tags if places[t]), default=-1)

        while True:
            found = _TOKEN.search(source, at, last_tag) if at < last_tag else None
            end = found.start() if found else len(source)
            if end > at and not skipped:
                buffer.append(source[at:end])
                if places["a"]:
                    links += end - at
            if not found:
                break
            at = found.end()
            if not found[2]:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    at = len(source)
                continue
            tag = found[2].lower()
            if tag not in _INLINE and not skipped:
                close_block()
            elif tag == "br":
                buffer.append(" ")
            if found[1]:
                if places[tag]:
                    pop_to(places[tag][-1])
                continue
            if tag in _VOID or found[3].endswith("/"):
                continue
            if tag not in _INLINE:
                closed, across = _CLOSES.get(tag, _CLOSES_PARAGRAPH)
                place = last(closed)
                if place > max(last(across), containers[-1] if containers else -1):
                    pop_to(place)
            label, aside = _label(tag, found[3])
            _, _, container, part = stack[-1] if stack else ("", False, 0, 0)
            whole = tag in ("html", "body", "article", "main")
            hidden = tag in _HIDDEN or (tag in _OTHER_PARTS and tag != "form") or (tag == "header" and not places["article"] and not places["main"])
            if tag == "form" or (aside and not whole and tag not in _INLINE):
                parts.append((part, tag == "form" or aside == 2))
                part = len(parts) - 1
            if tag not in _INLINE and tag not in _TEXT_BLOCKS:
                container = self._container(container, label)
                containers.append(len(stack))
            places[tag].append(len(stack))
            stack.append((tag, hidden, container, part))
            skipped += hidden
            if tag in _RAW:
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
                at = close.end() if close else len(source)
                pop_to(len(stack) - 1)
        close_block()
        self._keep_article_parts(found_blocks, parts)

    def _keep_article_parts(self, blocks: list[tuple[tuple[int, str, int], int, bool]], parts: list[tuple[int, bool]]) -> None:
        """Keep the blocks outside all parts that stand beside the article.

        A part that holds most of the running text is a wrapper of the article, whatever its
        name, if the headline is in it or if no sentence stands outside. Long comments are
        not. A part whose name only mentions something beside the article goes if half of
        its text or more is links.
        """
        running, sentences, headed, length, linked = ([0] * len(parts) for _ in range(5))
        for (_, text, links), part, headline in blocks:
            n = _running(text, links)
            running[part] += n
            sentences[part] += n >= _SENTENCE
            headed[part] += headline
            length[part] += len(text)
            linked[part] += links
        for part in range(len(parts) - 1, 0, -1):
            for sums in (running, sentences, headed, length, linked):
                sums[parts[part][0]] += sums[part]
        kept = [True]
        for part, (around, certain) in enumerate(parts[1:], 1):
            wrapper = 2 * running[part] > running[0] and (headed[part] or sentences[part] == sentences[0])
            kept.append(kept[around] and bool(wrapper or (not certain and 2 * linked[part] < length[part])))
        self.blocks = [block for block, part, _ in blocks if kept[part]]

    def path(self, container: int) -> str:
        labels = []
        while container > 0:
            labels.append(self.labels[container])
            container = self.parents[container]
        return " ".join(reversed(labels))

    def container_at(self, path: str) -> int | None:
        """The container with this path, if the page has it."""
        found: int | None = 0
        for label in path.split(" "):
            found = self.inner.get((found, label))
            if found is None:
                return None
        return found

    def best_container(self) -> tuple[int, float]:
        """The container of the article around the most running text, and its score.

        Text counts fully for its own container and half for each next one outside; text in
        links counts against it. Of equal scores the innermost container wins, then the
        first in the page. It is then widened to the whole article.
        """
        scores = [0.0] * len(self.labels)
        for container, text, links in self.blocks:
            scores[container] += len(text) - 2 * links
        for container in range(len(scores) - 1, 0, -1):
            scores[self.parents[container]] += scores[container] / 2
        depths = [0]
        for container in range(1, len(scores)):
            depths.append(depths[self.parents[container]] + 1)
        best = max(range(1, len(scores)), key=lambda c: (scores[c], depths[c], -c), default=0)
        return self._widened(best), scores[best]

    def _widened(self, container: int) -> int:
        """The container of the whole article of which ``container`` holds the largest part.

        This is the outermost article or main element around it. Without one, it is the
        outermost container that has text of its own, such as a title, or other children
        with at least a quarter as much running text.
        """
        own = [0] * len(self.labels)
        for at, text, links in self.blocks:
            own[at] += _running(text, links)
        total = own.copy()
        for at in range(len(total) - 1, 0, -1):
            total[self.parents[at]] += total[at]
        found, whole, spread, inner = container, 0, True, container
        while inner > 0:
            if self.labels[inner].split(".")[0] in ("article", "main"):
                whole = inner
            around = self.parents[inner]
            if spread and around > 0:
                beside = total[around] - total[inner]
                titled = own[around] and self.labels[around].split(".")[0] not in ("html", "body")
                if titled or 4 * beside >= total[inner] > 0:
                    found = around
                elif beside:
                    spread = False
            inner = around
        return whole or found

    def text(self, container: int) -> str:
        """The blocks inside a container."""
        inside = [container == 0]
        for at in range(1, len(self.labels)):
            inside.append(at == container or inside[self.parents[at]])
        return "\n\n".join(text for at, text, _ in self.blocks if inside[at])


def _running(text: str, links: int) -> int:
    """Characters of running text in a block; text in links counts against it."""
    return max(0, len(text) - 2 * links)


def article(source: str, path: str | None) -> str:
    """Blocks inside the container ``path``, or inside the page's own best one."""
    page = Page(source)
    container = page.container_at(path) if path else None
    return (container and page.text(container)) or page.text(page.best_container()[0])


#: Keys over which the pages of each host are spread.
_SPREAD = 64


def extract_articles(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Id, url, article ``text`` and its length ``n_chars`` of every page.

    A null or empty page has an empty text. Pages without a host in their url use their
    own best container. Of paths with equally many votes the last in code-point order wins.
    Repeated rows are kept; other columns are ignored; an empty table gives no rows. Pages
    are read whole, whatever their length.
    """
    host = F.lower(F.regexp_extract(F.col(url_column), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), F.nullif(host, F.lit("")).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for name, text in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = Page(text or "")
                container, score = page.best_container()
                if score > 0 and container:
                    votes[name, page.path(container)] += 1
            rows = [(*k, n) for k, n in votes.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("host", "path", "votes"), r, strict=True)) for r in rows], _VOTES)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(h or "", p) for h, p in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["id", "url", "text", "n_chars"],
            )

    votes = source.where("host is not null").select("host", "html").mapInArrow(vote, "host string, path string, votes long")
    votes = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = votes.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("top")).select("host", F.col("top.path").alias("path"))
    winners = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    id_type = source.schema["id"].dataType.simpleString()
    spread = source.withColumn("part", F.pmod(F.xxhash64("id", "url"), F.lit(_SPREAD)).cast("int"))
    result = spread.join(winners, ["host", "part"], "left").select("id", "url", "html", "path").mapInArrow(extract, f"id {id_type}, url string, text string, n_chars long")
    return result.withColumnRenamed("id", id_column).withColumnRenamed("url", url_column)


_VOTES = pa.schema([("host", pa.string()), ("path", pa.string()), ("votes", pa.int64())])
