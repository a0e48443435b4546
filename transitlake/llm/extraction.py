"""The main text of web pages, found by what the pages of a host have in common.

Each page names the container that holds its running text, as a path of tags
and classes such as ``div.page/article.post-#``, where numbers are left out.
The pages of a host vote on these paths, so that a page with hardly any text
follows the others. Then each page is read again, and the text inside its
host's container is taken. Parts that never belong to an article, such as
menus, forms, adverts and reader comments, are known by their tags and names
and left out in both readings.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.frames import record_batches, staged
from transitlake.llm.reputation import url_host

#: Elements that start a new line. All others are part of the line around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot
    th thead tr ul""".split())
#: Those of them that hold text; all others are containers.
TEXT_BLOCKS = frozenset("""blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li ol p pre summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements that are never part of an article.
LEFT_OUT = frozenset("aside dialog fieldset footer form head menu nav option search".split())
#: Words in classes and ids of such parts.
LEFT_OUT_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo promotion related replies share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: A container holds the article if it has this share of the page's running text, in percent.
LEAST_SHARE = 80
#: A page's vote counts as much as its text is long, up to so many characters.
FULL_VOTE = 1000
#: Paths with fewer votes than this share of the best one's are no alternative to it, and at most so many are kept.
LEAST_VOTES, MOST_PATHS = 0.1, 10

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg|math|select|button|object|video|audio|canvas)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?<![^\s\"'/])(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Line:
    """The text of a block, with the path of its container."""

    path: str
    tag: str
    text: str
    linked: int  # characters in links


@dataclass
class Element:
    """An open block element."""

    tag: str
    path: str
    left_out: bool
    heading_only: bool


def _named(rest: str) -> tuple[list[str], bool]:
    """The classes in a tag, without numbers, and whether its names say that it is no part of an article."""
    classes, unwanted = [], False
    for name, *values in _NAMES.findall(rest):
        for value in html.unescape("".join(values)).split():
            words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())
            unwanted |= not LEFT_OUT_NAMES.isdisjoint(words) and words[0] not in ("has", "no", "with", "without")
            if name.lower() == "class":
                classes.append(re.sub(r"\d+", "#", value).replace("/", "|"))
    return classes, unwanted


def read_lines(page: str) -> list[Line]:
    """The lines of a page's blocks in order, without the parts that never belong to an article.

    Of headers, only headings inside an article are kept. Unclosed and
    misplaced tags are read as browsers do, in the main.
    """
    lines: list[Line] = []
    stack = [Element("", "", False, False)]
    held: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_line() -> None:
        nonlocal linked
        top = stack[-1]
        text = " ".join("".join(held).split())
        if text and not top.left_out and (not top.heading_only or top.tag in ("h1", "h2", "h3", "h4", "h5", "h6")):
            lines.append(Line(top.path, top.tag, text, linked))
        held.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].left_out:
            held.append(html.unescape(text) if "&" in text else text)
            linked += len(held[-1]) * in_link

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                held.append(" ")
            continue
        close_line()
        in_link = False
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        # A paragraph ends where any other block starts, an item where the next one does.
        if stack[-1].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "hr") or (stack[-1].tag == tag and tag in ("li", "dd", "dt", "td", "th", "tr", "option")):
            stack.pop()
        top = stack[-1]
        classes, unwanted = _named(token["rest"]) if token["rest"] else ([], False)
        whole = tag in ("html", "body", "main", "article")
        path = top.path if tag in TEXT_BLOCKS or tag in ("html", "body") else f"{top.path}/{'.'.join([tag, *classes])}"
        in_header = tag == "header" and "/article" not in top.path and "/main" not in top.path
        stack.append(Element(tag, path, top.left_out or tag in LEFT_OUT or in_header or (unwanted and not whole), top.heading_only or tag == "header"))
    add(page[at:])
    close_line()
    return lines


def inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def main_container(lines: list[Line]) -> tuple[str, int]:
    """The deepest path that holds the first main heading and most of the running text, and how much text that is.

    Text in links counts against a line.
    """
    held = Counter()
    heading = next((line.path for line in lines if line.tag == "h1"), None)
    total = 0
    for line in lines:
        weight = max(len(line.text) - 2 * line.linked, 0)
        total += weight
        path = line.path
        while path:
            held[path] += weight
            path = path.rpartition("/")[0]
    good = [path for path, n in held.items() if 100 * n >= LEAST_SHARE * total and (heading is None or inside(heading, path))]
    best = max(good, key=lambda path: (path.count("/"), held[path], path), default="")
    return best, held[best] if best else total


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): the containers that the pages (host, html) of each host vote for, best first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = Counter()
        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                path, length = main_container(read_lines(page))
                if length:
                    votes[host, path] += min(length, FULL_VOTE)
            if len(votes) > 100_000:
                yield from record_batches(((*key, n) for key, n in votes.items()), schema)
                votes.clear()
        yield from record_batches(((*key, n) for key, n in votes.items()), schema)

    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("votes", pa.int64())])
    votes = pages.where("host != '' and html != ''").select("host", "html").mapInArrow(run, "host string, path string, votes long")
    ranked = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    best = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= MOST_PATHS)
    paths = F.sort_array(F.collect_list(F.struct("rank", "path", "votes")))
    return best.groupBy("host").agg(paths.alias("p")).select(
        "host", F.transform(F.filter("p", lambda p: p["votes"] >= LEAST_VOTES * F.col("p")[0]["votes"]), lambda p: p["path"]).alias("paths"))


def article(page: str, paths: list[str]) -> str:
    """The text inside the first of the paths that the page has, one line for each block; else inside its own best container."""
    lines = read_lines(page)
    chosen = next((path for path in paths if any(inside(line.path, path) for line in lines)), None)
    if chosen is None:
        chosen, _ = main_container(lines)
    return "\n".join(line.text for line in lines if inside(line.path, chosen))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for pages (page_id, url, html).

    The text is empty if the html is null or has none. Pages without a host
    take part in no vote and follow their own best container. Repeated rows are
    kept, and vote each.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    winners = staged(host_paths(hosted), "paths")  # small enough to be sent to the workers, unless there are very many hosts
    nobody = F.concat(F.lit("/"), F.col("page_id").cast("string"))  # no host's name; keeps pages without one apart
    found = hosted.withColumn("host", F.when(F.col("host") != "", F.col("host")).otherwise(nobody)).join(winners, "host", "left")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((i, url, article(page or "", paths or [])) for i, url, page, paths in zip(*(c.to_pylist() for c in batch.columns)))
            yield from record_batches(((i, url, text, len(text)) for i, url, text in texts), schema)

    return found.select("page_id", "url", "html", "paths").mapInArrow(run, "page_id long, url string, text string, n_chars long")
