"""Main text of web pages, told from boilerplate by how a whole site uses
its layout.

The branches of all pages of a host are merged into one style tree. A branch
that looks and reads the same on page after page carries no information, so
its importance, an entropy over layouts and contents, is near zero, and it is
cut from each page. So is a single block of text that most pages have there. Only
what most pages of the site have can be boilerplate: a heading that some stories share
stays. What its element or class name declares as a menu, an advert and the like is
cut in any case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha1
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize

#: Elements that never belong to the main text.
CUT = frozenset("""head title script style noscript template svg iframe object canvas audio video nav aside footer
    header form button select textarea menu dialog""".split())
#: The same, said by a whole class name or id, and by a role. Names that may
#: as well belong to content, such as a header or a notice, are left to the style tree.
CUT_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar navigation menu
    breadcrumb breadcrumbs sidebar comments disqus cookies newsletter pagination pager toolbar""".split())
CUT_ROLES = frozenset("banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Elements that hold the main text whatever they are called.
_KEPT = frozenset("html body main article".split())
#: Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
#: Blocks that hold text of their own and end where the next one begins.
_LEAVES = frozenset("p li dd dt h1 h2 h3 h4 h5 h6 hr td th tr tbody thead tfoot".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "template")}


def page_blocks(html: str | None) -> list[tuple[str, tuple[str, ...]]]:
    """The text blocks of a page in order, each with the branch it lies on
    (element and class names from the top), without what is always cut."""
    html, blocks, words, at = html or "", [], [], 0
    stack: list[tuple[str, str, bool]] = []  # open elements: tag, name in the branch, whether it is cut
    cut = main = 0
    leaf: tuple[str, ...] = ()  # name of the open block that holds text of its own

    def close(upto: int) -> None:
        nonlocal cut, main
        for tag, _, is_cut in stack[upto:]:
            cut -= is_cut
            main -= tag in ("article", "main")
        del stack[upto:]

    def flush() -> None:
        if words and (text := " ".join(unescape("".join(words)).split())):
            blocks.append((text, tuple(name for _, name, _ in stack) + leaf))
        words.clear()

    while at < len(html):
        found = _MARKUP.search(html, at)
        if not cut:
            words.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in BLOCKS:
            flush()
            leaf = ()
        if found[1]:
            upto = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if upto is not None:
                close(upto)
            continue
        if tag == "br":
            words.append(" ")
        if tag in _VOID:
            continue
        if stack and stack[-1][0] == tag and tag in _LEAVES:
            close(len(stack) - 1)
        names = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(found[3])] if found[3] else []
        # Ids and numbers differ from page to page.
        named = re.sub(r"\d+", "", " ".join(name for kind, name in names if kind != "id"))
        named = f"{tag}.{named}" if named else tag
        is_cut = tag in CUT and not (tag == "header" and main) or tag not in _KEPT and any(
            not (CUT_ROLES if kind == "role" else CUT_NAMES).isdisjoint(name.split()) for kind, name in names)
        if is_cut and tag not in BLOCKS:
            words.append(" ")
        if is_cut or tag in BLOCKS and tag not in _LEAVES:
            stack.append((tag, named, is_cut))
            cut += is_cut
            main += tag in ("article", "main")
        elif tag in _LEAVES:
            leaf = (named,)
        if tag in _RAW_END:
            end = _RAW_END[tag].search(html, at)
            at = end.start() if end else len(html)
    flush()
    return blocks


def _with_text(branch: tuple[str, ...], text: str) -> str:
    """Name of a single block of text on a branch."""
    return f"{'>'.join(branch)}={sha1(text.encode('utf-8')).hexdigest()[:16]}"


def _host(url: str = "url") -> F.Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def unimportant_branches(pages: DataFrame, least_pages: int = 5, importance: float = 0.2,
                         content_weight: float = 0.9) -> DataFrame:
    """``host`` and ``cut``, the branches of its style tree that carry next
    to no information.

    Importance is the entropy of a branch's contents over the pages that have
    it, and with the rest of the weight that of its layouts, each 0 if all
    pages agree and 1 if none do. Pages of equal text count once, and a
    branch needs ``least_pages`` of them to be judged.

    Each block of text is also judged by itself: its importance is 1 if one of
    the pages with its branch has it there, and 0 if all do. What is cut then
    is named by branch and text. Nothing is cut that half of the site's pages or
    fewer have.
    """

    def branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for host, html in zip(rows.column(0).to_pylist(), rows.column(1)):
                blocks, below = page_blocks(html.as_py()), {}
                whole = crc32("\n".join(text for text, _ in blocks).encode("utf-8"))
                for text, branch in blocks:
                    for depth in range(1, len(branch) + 1):
                        layout, content = below.get(branch[:depth], (0, 0))
                        below[branch[:depth]] = (crc32("".join(branch[depth:depth + 1]).encode("utf-8"), layout),
                                                 crc32(text.encode("utf-8"), content))
                out += [(host, ">".join(branch), whole, *seen, None) for branch, seen in below.items()]
                out += [(host, ">".join(branch), whole, None, None, _with_text(branch, text))
                        for text, branch in dict.fromkeys(blocks) if branch]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(
                    zip(*out) if out else [[]] * 6,
                    [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()])],
                names=["host", "branch", "page", "layout", "content", "text"])

    seen = materialize(pages.select(_host().alias("host"), "html").where("host != ''").mapInArrow(
        branches, "host string, branch string, page long, layout long, content long, text string").distinct())
    whole, texts = seen.where("text IS NULL"), seen.where("text IS NOT NULL")

    def entropy(of: str) -> DataFrame:
        counts = whole.groupBy("host", "branch", of).agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n")
        value = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
        return counts.groupBy("host", "branch").agg(total.alias("pages"), value.alias(of)).where(F.col("pages") >= least_pages)

    both = entropy("content").join(entropy("layout").drop("pages"), ["host", "branch"])
    # The top of the tree is on every page.
    both = both.join(both.groupBy("host").agg((F.max("pages") / 2).alias("half")), "host")
    low = both.where(F.col("pages") > F.col("half")).where(content_weight * F.col("content") + (1 - content_weight) * F.col("layout") < importance)
    on_pages = texts.groupBy("host", "branch", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    common = on_pages.join(both.select("host", "branch", "pages", "half"), ["host", "branch"]).where(F.col("n") > F.col("half")).where(
        1 - F.log("n") / F.log("pages") < importance)
    low = low.select("host", "branch").unionByName(common.select("host", F.col("text").alias("branch")))
    return low.groupBy("host").agg(F.collect_set("branch").alias("cut"))


def extract_main_text(pages: DataFrame, least_pages: int = 5, importance: float = 0.2) -> DataFrame:
    """One row per page: ``page_id``, ``url``, its main ``text`` and
    ``n_chars``, the text's length.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line in page order. Null and
    empty pages have an empty text. Pages without a host are not compared
    with others. Repeated rows are all returned; other columns are not read.
    """
    cut = materialize(unimportant_branches(pages, least_pages, importance))
    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(cut, "host", "left")

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = []
            for html, branches in zip(rows.column("html"), rows.column("cut").to_pylist()):
                gone = set(branches or ())
                found.append("\n\n".join(
                    text for text, branch in page_blocks(html.as_py())
                    if not gone or _with_text(branch, text) not in gone
                    and not any(">".join(branch[:d]) in gone for d in range(1, len(branch) + 1))))
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(found, pa.string()),
                 pa.array(map(len, found), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return rows.select("page_id", "url", "html", "cut").mapInArrow(
        texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
