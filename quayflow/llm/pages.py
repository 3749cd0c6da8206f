"""Main text of web pages, with the help of each site's style tree.

Pages of one host share a template.  Their documents are merged into a tree of
presentation nodes: elements by tag, class and id, below each other.  For every node
the tree knows how varied its content is over the host's pages, as the entropy of its
texts relative to that of whole pages.  Branches that say much the same on every page
are template, and are cut from each page.  What varies but is no article either, such
as menus, adverts, forms or reader comments, is recognised by the role that its tag,
class or id names.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import map_batches, schema_like
from quayflow.session import ensure_checkpoint_dir

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>""", re.DOTALL)
#: A whole attribute, so that no name is found within another's name or value.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+))?""")
#: Elements that run on within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements and names of classes and ids that are never part of an article.
ASIDE = frozenset("head nav footer aside form button select menu dialog svg canvas object audio video".split())
ROLES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo promoted related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: A start tag that also ends an open element of one of these kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LEAST_PAGES = 10
LEAST_IMPORTANCE = 0.1
#: A node with more of the page's text than this is the page's content.
MOST_SHARE = 0.3
MOST_BROADCAST_ROWS = 1_000_000


def node(parent: int, tag: str, names: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{parent}/{tag} {names}") >> 1


class Block:
    """A run of text and the open elements around it."""

    __slots__ = ("text", "nodes", "aside", "main")

    def __init__(self, text: str, stack: list[tuple[str, int, bool, bool]]):
        self.text = text
        self.nodes = [entry[1] for entry in stack]
        self.aside, self.main = stack[-1][2:]


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order."""
    found: list[Block] = []
    # Of each open element: tag, node, whether it lies aside of the article, whether within it.
    stack = [("", 0, False, False)]
    pieces: list[str] = []

    def end_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                found.append(Block(text, stack))
            pieces.clear()

    at = 0
    while match := TAG.search(page, at):
        pieces.append(page[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        if not tag or tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        if tag in RAW:
            if not closing:
                end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
            continue
        end_block()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in EMPTY:
            continue
        if stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
            stack.pop()
        named = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = " ".join(named.get(name, "") for name in ("class", "id", "role")).strip()
        _, parent, aside, main = stack[-1]
        hidden = "hidden" in named or named.get("aria-hidden") == "true"
        aside = aside or tag in ASIDE or hidden or (tag == "header" and not main) or (tag != "body" and not ROLES.isdisjoint(re.split(r"[\s_-]+", names)))
        stack.append((tag, node(parent, tag, names), aside, main or tag in ("article", "main")))
    pieces.append(page[at:])
    end_block()
    return found


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one per line, without the ``template`` branches."""
    kept = [b for b in blocks(page or "") if not b.aside and template.isdisjoint(b.nodes)]
    if any(b.main for b in kept):
        kept = [b for b in kept if b.main]
    return "\n".join(b.text for b in kept)


def host(url: str | None) -> str:
    """The host of an address, or nothing."""
    return (url or "").partition("://")[2].partition("/")[0].partition("?")[0].lower()


def style_trees(pages: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Template branches: ``host`` and ``node`` of all nodes of low importance.

    ``pages`` has ``url`` and ``html``.  Only hashes of contents are shuffled, counted
    before the exchange, so a host with very many pages costs no task more than others.
    """

    def run(batch: pa.RecordBatch) -> dict:
        seen: Counter[tuple[str, int, int]] = Counter()
        sizes: Counter[tuple[str, int, int]] = Counter()
        for url, page in zip(batch["url"].to_pylist(), batch["html"].to_pylist()):
            below: dict[int, list[str]] = {}
            for block in blocks(page or ""):
                for number in block.nodes:
                    below.setdefault(number, []).append(block.text)
            for number, texts in below.items():
                key = (host(url), number, xxhash.xxh3_64_intdigest("\n".join(texts)) >> 1)
                seen[key] += 1
                sizes[key] += sum(map(len, texts))
        hosts, nodes, contents = zip(*seen) if seen else ((), (), ())
        return {
            "host": pa.array(hosts, pa.string()), "node": pa.array(nodes, pa.int64()), "content": pa.array(contents, pa.int64()),
            "n": pa.array(seen.values(), pa.int64()), "size": pa.array([sizes[key] for key in seen], pa.int64()),
        }

    counted = map_batches(pages.select("url", "html"), run, "host string, node bigint, content bigint, n bigint, size bigint")
    contents = counted.groupBy("host", "node", "content").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    nodes = contents.groupBy("host", "node").agg(total.alias("pages"), entropy.alias("entropy"), F.sum("size").alias("size"))
    roots = nodes.where("node = 0").select("host", F.col("entropy").alias("all_entropy"), F.col("size").alias("all_size"))
    low = (F.col("entropy") < least_importance * F.col("all_entropy")) & (F.col("size") < MOST_SHARE * F.col("all_size"))
    return nodes.where(F.col("pages") >= least_pages).join(roots, "host").where(low).select("host", "node")


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``.

    A page that is null, empty or has no article text gives an empty text.  Pages
    without a host form one site of their own.  Repeated rows are extracted alike.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    template = style_trees(pages).groupBy("host").agg(F.collect_set("node").alias("template")).checkpoint()
    size = template.agg(F.sum(F.size("template"))).first()[0] or 0
    rows = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", "^[^:]*://([^/?]*)", 1), F.lit(""))).alias("host"))
    marked = rows.join(F.broadcast(template) if size <= MOST_BROADCAST_ROWS else template, "host", "left").select("page_id", "url", "html", "template")

    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(page, frozenset(nodes or ())) for page, nodes in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())}

    return map_batches(marked, run, schema_like(rows, ["page_id"], "url string, text string"))
