"""Main text of web pages by wrapper induction over pages of the same host.

Pages of a host share a template. Their DOM trees are aligned by simple tree
matching, which finds the largest set of nodes that two trees have in common in
the same order; runs of like siblings (paragraphs, list items) count as one
node. Text that stays the same from page to page is template, nodes whose text
varies are slots, and slots hold the content unless their element or class says
that they are navigation, adverts and the like.

Trees are aligned in groups, but texts are counted per host over all its groups,
so what is template does not depend on the group that a page falls into.
"""

from __future__ import annotations

import html as entities
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import Columns, map_columns, read_table
from acctlake.session import stage

# Pages aligned with each other at once.
GROUP_PAGES = 256
# A text is template if so many different pages have its node and this share of them agrees on it.
CONSTANT_PAGES = 5
CONSTANT_SHARE = 0.8
# What a character in an element set aside counts when the main slot of a host is chosen.
ASIDE_WEIGHT = 0.1

# Never set aside, whatever their class.
KEPT = frozenset("html body main article".split())
HIDDEN = frozenset("script style noscript template iframe object svg head select datalist".split())
ASIDE = frozenset("nav footer aside header form button menu dialog".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a following one of the second set closes.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "head": {"body"},
}
# Names in class, id or role, or their last part; `has-sidebar` is a layout, not a sidebar.
ASIDE_CLASS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget",
    re.IGNORECASE,
)

_LAYOUT = frozenset("has with no without hide layout".split())

_TAG = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|([!?])[^>]*>)""")
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block element: its name, whether it is set aside, its own texts and its children, in page order."""

    name: str
    aside: bool = False
    parts: list = field(default_factory=list)
    constant: bool = False

    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


@dataclass(eq=False)
class Run:
    """Neighbouring siblings of the same name, taken together as one node of a page's tree.

    ``path`` stands for the names from the root to here, ``text`` for the path
    and the run's own text (0 if it has none).
    """

    path: int
    text: int
    chars: int
    aside: bool
    depth: int
    above: Run | None = None
    nodes: list[Node] = field(default_factory=list)
    below: list[Run] = field(default_factory=list)


@dataclass(eq=False)
class Slot:
    """A node of a wrapper, with how many pages showed each text of so many characters there."""

    path: int
    aside: bool = False
    slots: list[Slot] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)


def number(text: str, seed: int = 0) -> int:
    """A hash of a text that is the same in every process and fits a signed long."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed) >> 1


def parse(page: str) -> Node:
    """The tree of a page's visible block elements."""
    root = Node("root")
    open_: list[Node] = [root]
    text: list[str] = []
    at = 0

    def flush() -> None:
        if text:
            words = " ".join(entities.unescape("".join(text)).split())
            if words:
                open_[-1].parts.append(words)
            text.clear()

    while True:
        tag = _TAG.search(page, at)
        text.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            if not tag[4]:  # a comment
                end = page.find("-->", at)
                at = end + 3 if end >= 0 else len(page)
            continue
        name = tag[2].lower()
        if name in ("script", "style", "title", "textarea") and not tag[1]:
            end = re.compile(rf"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in ("script", "style", "title", "textarea") or name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        flush()
        if tag[1]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].name.partition(".")[0] == name:
                    del open_[depth:]
                    break
            continue
        if open_[-1].name.partition(".")[0] == "p" or name in CLOSED_BY.get(open_[-1].name.partition(".")[0], ()):
            open_.pop()
        mark = " ".join(filter(None, (value for found in _CLASS.findall(tag[3]) for value in found))) if tag[3] else ""
        inside = any(node.name.partition(".")[0] in ("article", "main") for node in open_)
        aside = name in ASIDE and not (inside and name == "header")
        aside = aside or name not in KEPT and any(map(is_aside_name, mark.split()))
        node = Node(f"{name}.{re.sub('[0-9]+', '', mark)}" if mark else name, aside)
        if name not in HIDDEN:
            open_[-1].parts.append(node)
        if name not in VOID:
            open_.append(node)
    flush()
    return root


def is_aside_name(name: str) -> bool:
    """Whether a class, id or role such as ``sidebar``, ``site-nav`` or ``comment-list`` names something beside the text."""
    parts = [part for part in re.split("[-_]+", name) if part]
    if not parts or parts[0].lower() in _LAYOUT:
        return False
    return bool(ASIDE_CLASS.fullmatch(name) or ASIDE_CLASS.fullmatch(parts[-1]) or re.fullmatch("comments?", parts[0], re.IGNORECASE))


def runs(nodes: list[Node]) -> list[list[Node]]:
    """Neighbouring siblings of the same name, taken together."""
    out: list[list[Node]] = []
    for node in nodes:
        if out and out[-1][0].name == node.name:
            out[-1].append(node)
        else:
            out.append([node])
    return out


def page_runs(root: Node) -> list[Run]:
    """The runs of a page's tree, each before the ones below it."""
    out: list[Run] = []
    todo: list[tuple[Run | None, list[Node]]] = [(None, [root])]
    while todo:
        above, nodes = todo.pop()
        path = number(nodes[0].name, above.path if above else 0)
        own = [part for node in nodes for part in node.parts if isinstance(part, str)]
        aside = nodes[0].aside or above is not None and above.aside
        text = number("\n".join(own), path) if own else 0
        run = Run(path, text, sum(map(len, own)), aside, above.depth + 1 if above else 0, above, nodes)
        if above:
            above.below.append(run)
        out.append(run)
        todo += [(run, part) for part in reversed(runs([child for node in nodes for child in node.children()]))]
    return out


def matched(slot: Slot, run: Run) -> int:
    """Simple tree matching: how many nodes the slot's tree and the run's have in common."""
    return 1 + best_pairs(slot.slots, run.below)[0] if slot.path == run.path else 0


def best_pairs(slots: list[Slot], below: list[Run]) -> tuple[int, list[tuple[int, int]]]:
    """The order-preserving pairing of slots and runs with most nodes in common, and that number."""
    if [slot.path for slot in slots] == [run.path for run in below]:
        return len(slots), [(i, i) for i in range(len(slots))]
    score = [[0] * (len(below) + 1) for _ in range(len(slots) + 1)]
    common = [[matched(slot, run) for run in below] for slot in slots]
    for i in range(len(slots)):
        for j in range(len(below)):
            score[i + 1][j + 1] = max(score[i][j + 1], score[i + 1][j], score[i][j] + common[i][j])
    pairs, i, j = [], len(slots), len(below)
    while i and j:
        if score[i][j] == score[i - 1][j]:
            i -= 1
        elif score[i][j] == score[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return score[-1][-1], pairs[::-1]


def align(slot: Slot, run: Run) -> None:
    """Lay a run of a page on a wrapper slot and count its text; nodes that the wrapper lacks are added to it."""
    if run.text:
        slot.texts[run.text, run.chars] += 1
    partner = {j: slot.slots[i] for i, j in best_pairs(slot.slots, run.below)[1]}
    place = 0
    for j, part in enumerate(run.below):
        if j not in partner:
            partner[j] = Slot(part.path, part.aside)
            slot.slots.insert(place, partner[j])
        align(partner[j], part)
        place = slot.slots.index(partner[j]) + 1


COUNTS = "slot long, path long, aside boolean, text long, chars long, pages long"


def slot_texts(pages: list[Run]) -> Iterator[tuple]:
    """Align the trees of different pages of one host and count the texts of each slot, as rows of ``COUNTS``.

    A slot is named by its path and its place among slots of the same path, so
    that groups of the same host agree on it.
    """
    wrapper = Slot(pages[0].path)
    for page in pages:
        align(wrapper, page)
    todo = [(0, wrapper)]
    while todo:
        name, slot = todo.pop()
        yield from ((name, slot.path, slot.aside, text, chars, n) for (text, chars), n in slot.texts.items())
        places: Counter = Counter()
        for below in slot.slots:
            todo.append((number(f"{below.path} {places[below.path]}", name), below))
            places[below.path] += 1


def host_templates(counts: DataFrame) -> DataFrame:
    """Per ``host``, its ``constants`` (texts that are template) and the path of its ``main`` slot.

    ``counts`` has rows of ``COUNTS`` with their ``host``. The main slot is the one with most text.
    """
    slot = ["host", "slot", "path", "aside"]
    texts = counts.groupBy(*slot, "text", "chars").agg(F.sum("pages").alias("pages"))
    slots = texts.groupBy(*slot).agg(
        F.sum("pages").alias("shown"),
        F.max("pages").alias("most"),
        F.max_by("text", "pages").alias("text"),
        F.sum(F.col("pages") * F.col("chars")).alias("chars"),
    )
    constant = (F.col("shown") >= CONSTANT_PAGES) & (F.col("most") >= CONSTANT_SHARE * F.col("shown"))
    weight = F.when(~F.col("aside"), F.col("chars").cast("double")).when(~constant, F.col("chars") * ASIDE_WEIGHT)
    return slots.groupBy("host").agg(
        F.collect_set(F.when(constant, F.col("text"))).alias("constants"),
        F.max(F.when(weight.isNotNull(), F.struct(weight.alias("weight"), "path")))["path"].alias("main"),
    )


def texts(root: Node, constant: bool = False, aside: bool = False) -> Iterator[str]:
    """Texts of a tree in page order; constant ones and those set aside only if asked for."""
    todo: list[tuple[Node, Node | str]] = [(root, root)]
    while todo:
        holder, part = todo.pop()
        if isinstance(part, Node):
            if aside or not part.aside:
                todo += [(part, below) for below in reversed(part.parts)]
        elif constant or not holder.constant:
            yield part


def extract_page(page: str, constants: frozenset[int], main: int | None) -> str:
    """The main text of a page, given its host's template.

    Elements around the host's main slot are not set aside, whatever they are
    called. If all is template, what stands beside the main slot is kept with it.
    """
    root = parse(page)
    around_main: dict[int, Node] = {}
    for run in page_runs(root):
        if run.text in constants:
            for node in run.nodes:
                node.constant = True
        around = run if run.path == main else None
        if around:
            around_main |= {id(node): node for node in (run.above or run).nodes}
        while around:
            for node in around.nodes:
                node.aside = False
            around = around.above
    return "\n".join(list(texts(root)) or (part for node in around_main.values() for part in texts(node, constant=True)))


def page_trees(pages: DataFrame) -> DataFrame:
    """``host``, ``copy`` (a hash of the visible text) and the runs of the tree of each page.

    Copies count as one page, so an article published several times is no
    template; most are left out here already, the others lie side by side when
    sorted by ``copy``.
    """

    def start():
        seen = set()

        def step(rows: Columns) -> Columns:
            out: Columns = {name: [] for name in ("host", "copy", "depth", "path", "text", "chars", "aside")}
            for host, page in zip(rows["host"], rows["html"]):
                root = parse(page or "")
                copy = number("\n".join(texts(root, constant=True, aside=True)))
                if (host, copy) in seen:
                    continue
                seen.add((host, copy))
                found = page_runs(root)
                out["host"].append(host)
                out["copy"].append(copy)
                for name in ("depth", "path", "text", "chars", "aside"):
                    out[name].append([getattr(run, name) for run in found])
            return out

        return step

    schema = "host string, copy long, depth array<int>, path array<long>, text array<long>, chars array<long>, aside array<boolean>"
    return map_columns(pages.select("host", "html"), start, schema, rows=64)


def planted(row: dict) -> Run:
    """The tree of a row of ``page_trees``."""
    line: list[Run] = []
    for depth, path, text, chars, aside in zip(row["depth"], row["path"], row["text"], row["chars"], row["aside"]):
        run = Run(path, text, chars, aside, depth)
        del line[depth:]
        if line:
            line[-1].below.append(run)
        line.append(run)
    return line[0]


def learn_templates(pages: DataFrame) -> DataFrame:
    """The template of every host of ``pages`` (``host``, ``html``), as ``host_templates`` returns it.

    Trees are dealt out by ranges of host and copy, so a large host is shared by
    many tasks and a small one stays together.
    """
    parts = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = page_trees(pages).repartitionByRange(parts, "host", "copy").sortWithinPartitions("host", "copy")
    names = ["host", *(part.split()[0] for part in COUNTS.split(", "))]
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Trees are as deep as pages nest their elements; Python's own calls take no room on the C stack.
        sys.setrecursionlimit(1_000_000)

        def result(host: str, group: list[Run]) -> pa.RecordBatch:
            rows = [(host, *row) for row in slot_texts(group)]
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)

        last, group = (None, None), []
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                for row in batch.slice(first, 64).to_pylist():
                    if (row["host"], row["copy"]) == last:
                        continue
                    if group and (row["host"] != last[0] or len(group) == GROUP_PAGES):
                        yield result(last[0], group)
                        group = []
                    last = row["host"], row["copy"]
                    group.append(planted(row))
        if group:
            yield result(last[0], group)

    return host_templates(dealt.mapInArrow(learn, f"host string, {COUNTS}"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``.

    Null or empty pages have an empty text; pages without a readable URL count
    as one host.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    read = pages.select("page_id", "url", "html", F.lower(host).alias("host"))
    templates = stage(learn_templates(read), "page-templates")

    def start():
        def step(rows: Columns) -> Columns:
            given = zip(rows["html"], rows["constants"], rows["main"])
            found = [extract_page(page or "", frozenset(constants or ()), main) for page, constants, main in given]
            return {"page_id": rows["page_id"], "url": rows["url"], "text": found}

        return step

    return map_columns(read.join(templates, "host", "left"), start, "page_id long, url string, text string", rows=64)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
