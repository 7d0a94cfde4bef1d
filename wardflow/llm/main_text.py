"""Main text of web pages, by the template their host's pages share.

Pages of one host are made by a few templates. A container of the page (an
element such as ``div`` with its class, and the containers around it) is a
token; containers that occur equally often on every page of the host form an
equivalence class. A class whose members stand once per page is a template's
skeleton, and nested in it lie the slots that pages fill. The skeleton
container that holds most of the running text, leaving out menus, adverts,
comments and the like, is the slot of the article.

The slot on every page of the host comes first. A slot nested in it, of one
template only, is taken where it holds nearly all the text of the outer one on
that page, unless the host's pages write their text right into the outer one.
What lies inside an ``article`` element, a list, a table or a figure belongs to
the article and is no slot. Templates of few pages, and hosts of one page, get
their slot from the page alone.

A null page counts as empty, and a page without an article slot has the empty
text.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle

CONTAINERS = set("html body div section article main nav header footer aside form ul ol table dl figure dialog menu details".split())
# Containers that are part of an article, never all of it.
CONTENT = set("ul ol table dl figure details".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements whose content is never text of the page. That of the first ones is
# no markup either, so without an end tag they last to the end of the page.
RAW = set("script style title textarea".split())
SILENT = RAW | set("noscript template svg iframe select button object".split())
# Containers nested deeper than this count as part of the last one.
DEPTH = 100
ASIDE_TAGS = set("nav footer aside form dialog menu".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|comments?|disqus|replies|respond|"
    r"sidebar|side|menu|nav\w*|breadcrumbs?|footer|share|social|related|newsletter|subscribe|popup|modal|widget|login|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Heads of the site; inside an article they hold its headline.
HEADER_WORDS = re.compile(r"(?:^|[\s_-])(?<!entry.)(?<!post.)(?<!article.)(?<!story.)(?:header|masthead)(?:$|[\s_-])", re.IGNORECASE)
# Classes that say what stands elsewhere on the page, such as "has-sidebar".
LAYOUT_WORDS = re.compile(r"(?<!\S)(?:has|with|no|without)[_-]\S+", re.IGNORECASE)
# Names of parts of an article that sound like something beside it, such as
# "related-work" or "side-effects"; "related-posts" is no such name.
SUBJECTS = re.compile(
    r"(?<!\S)(?:related|social|search|side|notices?|alert|menu|login|consent)[_-](?!(?:posts?|articles?|stories|links?|news|content|"
    r"items?|lists?|bar|box|block|section|widgets?|wrap\w*|container|area|icons?|buttons?|media|share|sharing|form|inner|pages?|"
    r"reading|topics?|videos?|products?|menu|nav)(?![a-z]))[a-z]\S*",
    re.IGNORECASE,
)
# Every alternative takes what it has read and never goes back, so malformed
# markup takes no longer than any other. A tag that never ends lasts to the end
# of the page, as in browsers.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
END = {tag: re.compile(rf"</{tag}(?![\w:-])[^>]*+(?:>|\Z)", re.IGNORECASE) for tag in SILENT}
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Blocks of text in page order, each with the containers around it."""
    path: list[tuple[str, str]] = []
    opened: dict[str, int] = defaultdict(int)
    parts: list[str] = []
    endless: set[str] = set()
    last = 0

    def finished() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(label for _, label in path[:DEPTH]), text

    def after(tag: str, start: int, empty: bool) -> int:
        """Where the page goes on after a silent element."""
        if empty and tag not in RAW:
            return start
        end = None if tag in endless else END[tag].search(html, start)
        if end:
            return end.end()
        endless.add(tag)
        return len(html) if tag in RAW and not empty else start

    while m := MARKUP.search(html, last):
        parts.append(html[last : m.start()])
        last = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in SILENT:
            if not m[1]:
                last = after(tag, last, m[3].endswith("/"))
            continue
        if tag == "br":
            parts.append(" ")
            continue
        yield from finished()
        if tag not in CONTAINERS:
            continue
        if not m[1]:
            # Numbers tell pages apart, not templates: "post-123".
            names = re.sub(r"\d+", "0", " ".join(a or b or c for _, a, b, c in NAMED.findall(m[3])))
            path.append((tag, f"{tag} {names}".strip()))
            opened[tag] += 1
        elif opened[tag]:
            while True:
                closed = path.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
    parts.append(html[last:])
    yield from finished()


@lru_cache(4096)
def is_aside(path: tuple[str, ...]) -> bool:
    """Whether a container is, or lies in, something beside the article."""
    inside = article = False
    for label in path:
        tag, _, names = label.partition(" ")
        if tag in ASIDE_TAGS or (tag == "header" and not inside):
            return True
        # An article within another one may be a comment.
        if tag not in ("html", "body", "main", "article") or (tag == "article" and article):
            names = LAYOUT_WORDS.sub("", names)
            if article:
                names = SUBJECTS.sub("", names)
            if ASIDE_WORDS.search(names) or (not inside and HEADER_WORDS.search(names)):
                return True
        inside = inside or tag in ("article", "main")
        article = article or tag == "article"
    return False


def tag_of(path: str) -> str:
    return path.rpartition("/")[2].partition(" ")[0]


@lru_cache(4096)
def possible_slots(path: tuple[str, ...]) -> tuple[str, ...]:
    """The containers around a block that may be an article's slot, outermost
    first; the empty path stands for the whole page."""
    out = [""]
    for label in path:
        tag = label.partition(" ")[0]
        if tag in CONTENT:
            break
        label = label.replace("/", "|")
        out.append(f"{out[-1]}/{label}")
        if tag == "article":
            break
    return tuple(out)


def measured(found: list[tuple[tuple[str, ...], str]]) -> dict[str, tuple[int, int, int]]:
    """Occurrences, characters of text, and those of them in no smaller slot
    that stands once on the page, of every possible slot."""
    times: dict[str, int] = defaultdict(int)
    chars: dict[str, int] = defaultdict(int)
    own: dict[str, int] = defaultdict(int)
    previous: set[str] = set()
    for slots, text in found:
        for slot in slots:
            chars[slot] += len(text)
            times[slot] += slot not in previous
        previous = set(slots)
    for slots, text in found:
        own[next(s for s in reversed(slots) if times[s] == 1)] += len(text)
    return {k: (times[k], chars[k], own[k]) for k in chars}


def article_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Blocks that may belong to an article, each with its possible slots."""
    return [(possible_slots(path), text) for path, text in blocks(html) if not is_aside(path)]


def page_containers(html: Column) -> Column:
    """``measured`` of each page, as an array of structs."""
    kind = pa.list_(pa.struct([("path", pa.string()), ("times", pa.int64()), ("chars", pa.int64()), ("own", pa.int64())]))

    @F.arrow_udf("array<struct<path:string,times:long,chars:long,own:long>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [measured(article_blocks(t or "")) for t in batch.to_pylist()]
            yield pa.array([[{"path": k, "times": n, "chars": c, "own": o} for k, (n, c, o) in f.items()] for f in found], kind)

    return run(html)


def slot_text(html: Column, slots: Column) -> Column:
    """``article`` of each page."""

    @F.arrow_udf("string")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, known in batches:
            yield pa.array([article(h or "", s or []) for h, s in zip(pages.to_pylist(), known.to_pylist())], pa.string())

    return run(html, slots)


def article(html: str, slots: list[dict], min_share: float = 0.8) -> str:
    """Text of the page's article, joined by spaces.

    ``slots`` are the host's, outer ones first: ``path``, whether it is on
    ``every`` page, and whether it is ``filled`` with text directly.
    """
    found = article_blocks(html)
    held = measured(found)
    here, filled = "", False

    def holds(path: str) -> bool:
        return path.startswith(here + "/") and held[path][1] >= min_share * held[here][1]

    for slot in slots:
        path = slot["path"]
        if path not in held:
            continue
        if slot["every"] or (holds(path) and (not filled or tag_of(path) in ("article", "main"))):
            here, filled = path, slot["filled"]
    if not filled:
        for path in sorted(held, key=lambda p: p.count("/")):
            if held[path][0] == 1 and holds(path):
                here = path
    return " ".join(text for inside, text in found if here in inside)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_slots(pages: DataFrame, min_share: float = 0.8, least: float = 0.001) -> DataFrame:
    """``host, slots``: the article slots of each host's templates, outer ones first.

    Occurrence vectors are compared by a sum of hashes over the pages, so no
    host's pages are ever gathered. Of each class that stands once per page, the
    deepest container with at least ``min_share`` of the class's text is the slot.
    Only containers on several pages, and on a share of ``least`` of the host's,
    count: a host's slots stay few however many pages it has.
    """
    each = pages.select("host", F.xxhash64("html").alias("page"), F.inline(page_containers(F.col("html"))))
    seen = each.groupBy("host", "path").agg(
        F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("times").alias("times"),
        F.sum("chars").alias("chars"),
        F.sum("own").alias("own"),
    )
    several = settle(seen.where("times = pages and pages > 1"), "skeletons")
    # The empty path stands for the whole page, so it is on all of them.
    skeleton = several.join(several.where("path = ''").select("host", F.col("pages").alias("all")), "host")
    skeleton = skeleton.where(F.col("pages") >= least * F.col("all"))
    best = skeleton.groupBy("host", "vector").agg(F.max("chars").alias("most"))
    depth = F.size(F.split("path", "/"))
    slot = F.struct(
        depth.alias("depth"), "chars", "path", (F.col("pages") == F.col("all")).alias("every"),
        (F.col("own") > (1 - min_share) * F.col("chars")).alias("filled"),
    )
    slots = (
        skeleton.join(best, ["host", "vector"])
        .where(F.col("chars") >= min_share * F.col("most"))
        .groupBy("host", "vector")
        .agg(F.max(slot).alias("slot"))
    )
    order = F.struct((~F.col("slot.every")).alias("some"), "slot.depth", "slot.path", "slot.every", "slot.filled")
    ranked = slots.groupBy("host").agg(F.sort_array(F.collect_list(order)).alias("s"))
    return ranked.select("host", F.transform("s", lambda x: F.struct(x["path"], x["every"], x["filled"])).alias("slots"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", result: str = "main_text", parts: int = 32) -> DataFrame:
    """``pages`` with the article's text added as column ``result``.

    A host's pages meet its slots in ``parts`` places, each with a copy of these,
    so a host with very many pages is the work of many tasks.
    """
    known = host_slots(pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).where(F.col("html").isNotNull()))
    known = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    part = F.pmod(F.xxhash64(url, html), F.lit(parts)).cast("int").alias("part")
    held = pages.select(F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), part).join(known, ["host", "part"], "left")
    return held.select("page.*", slot_text(F.col(f"page.{html}"), F.col("slots")).alias(result))
