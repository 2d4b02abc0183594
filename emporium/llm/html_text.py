"""Main text of web pages, chosen by gradient-boosted trees over the nodes of the page."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tags that only mark up text within a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content, and those whose content is never text of the page.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("button canvas form head iframe math noscript object script select style svg template textarea title".split())
#: Tags that end when another of the group starts in the same container; a paragraph ends with any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Containers of the whole page; text directly in them forms nodes of its own.
OUTER = frozenset(("#page", "html", "body"))
#: Words in tag names, classes, ids and roles that speak for and against main text.
FOR_TEXT = frozenset("article main content post entry story articlebody".split())
AGAINST_TEXT = frozenset(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disclaimer"
    " discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted"
    " related replies reply search secondary share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_ARTICLE = re.compile(r"<(?:article|main|h1)\b", re.I)

_LOOSE = "Some sentences of plain text, with commas. They go on for a while, as text does. "
_PROSE = f"<p>{_LOOSE.strip()}</p>"
#: Small pages that show the trees layouts which the sample may lack.
EXAMPLES = (
    "<body><header><a>Home</a> <a>News</a></header><nav><ul><li><a>One</a></li><li><a>Two</a></li></ul></nav><main><h1>A long title</h1>"
    f"{_PROSE * 6}</main><aside class=sidebar><h3>More</h3><ul><li><a>Other story</a></li></ul></aside><footer><p>Company, 2020</p></footer></body>",
    f"<body><div class='cookie notice'>We store cookies.</div><div><div class=content><h2>Title</h2>{_PROSE * 4}<ul><li>A point, made at some length</li></ul></div>"
    "<div class=comments><div><p>Nice text, thank you.</p></div><div><p>I agree with this, and more.</p></div></div></div><div class=ad>Buy now</div></body>",
    f"<body class=article><h1>Title</h1>{_PROSE * 3}<div class=promo>Buy this</div><footer>Company</footer></body>",
    f"<div class=post><h1>Title</h1>{_PROSE}<div class=ad>Buy this</div>{_PROSE * 2}<section class=comments><p>Fine, but too short.</p></section></div>",
    f"<article>{_PROSE}</article>",
    f"<body class=article><h1>Title</h1>{_LOOSE * 4}<br>{_LOOSE * 3}<div class=ad>Buy this</div>{_LOOSE * 2}</body>",
)


#: Nodes of a sampled page that one node of an example weighs as much as.
EXAMPLE_WEIGHT = 40.0


class Page:
    """The block nodes of a page in order, their features and the text of each block.

    Each stretch of text outside all blocks is a node too, with the tag ``#text``.
    Forms are left out, except one around the page itself: its tag is ignored.
    The time taken grows with the length of the page, however broken it is.
    """

    def __init__(self, source: str) -> None:
        self.parents, self.tags, self.signs, self.links = [-1], ["#page"], [(0, 0)], [0]
        self.texts: list[tuple[int, list[str]]] = []
        stack, at, linked, fresh = [0], 0, False, True
        opened: Counter[str] = Counter()
        last_end, form_end, unclosed = source.rfind(">"), 0, set()
        while True:
            found = _TOKEN.search(source, at) if at <= last_end else None
            text = source[at : found.start() if found else len(source)]
            if text and not (fresh and not html.unescape(text).strip()):
                if fresh:
                    self.texts.append((self._add(stack[-1], "#text", {"#text"}) if self.tags[stack[-1]] in OUTER else stack[-1], []))
                    fresh = False
                self.texts[-1][1].append(text)
                if linked:
                    self.links[self.texts[-1][0]] += len(text.strip())
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            closing, tag = found[1], found[2].lower()
            if tag == "br" and not fresh:
                self.texts[-1][1].append("\n")
            elif tag == "a":
                linked = not closing
            if tag in INLINE or tag in EMPTY:
                fresh = fresh or tag == "hr"
                continue
            fresh = True
            if closing:
                linked = linked and not opened[tag]
                while opened[tag]:
                    ended = self.tags[stack.pop()]
                    opened[ended] -= 1
                    if ended == tag:
                        break
                continue
            if tag in HIDDEN:
                if tag in unclosed or tag == "form" and at < form_end:
                    continue
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                if end and tag == "form" and (2 * (end.start() - at) > len(source) or _ARTICLE.search(source, at, end.start())):
                    form_end = end.start()
                elif end or tag not in ("form", "button", "head"):
                    at = end.end() if end else len(source)
                else:
                    unclosed.add(tag)
                continue
            open_tag = self.tags[stack[-1]]
            if open_tag == "p" or tag in ENDED_BY.get(open_tag, ()):
                opened[self.tags[stack.pop()]] -= 1
                if tag in ENDED_BY.get(self.tags[stack[-1]], ()):
                    opened[self.tags[stack.pop()]] -= 1
            names = {tag, *(w for x in _NAMES.findall(found[3]) for w in _WORD.findall("".join(x).lower()))} if found[3] else {tag}
            stack.append(self._add(stack[-1], tag, names))
            opened[tag] += 1
        self.texts = [(n, " ".join(html.unescape("".join(x)).split())) for n, x in self.texts]

    def _add(self, parent: int, tag: str, names: set[str]) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.signs.append((len(names & FOR_TEXT), len(names & AGAINST_TEXT)))
        self.links.append(0)
        return len(self.parents) - 1

    def features(self) -> np.ndarray:
        """Per node: depth, text size, link share, text and marks per node below, siblings, and words for and against on it and above."""
        n = len(self.parents)
        own, marks = [0] * n, [0] * n
        for k, text in self.texts:
            own[k] += len(text)
            marks[k] += text.count(".") + text.count(",")
        size, mark, link, below, depth = own[:], marks, self.links[:], [1] * n, [0] * n
        children: list[int] = [0] * n
        alike: dict[tuple[int, str], int] = {}
        for k in range(n - 1, 0, -1):
            p = self.parents[k]
            size[p] += size[k]
            mark[p] += mark[k]
            link[p] += link[k]
            below[p] += below[k]
            children[p] += 1
            alike[p, self.tags[k]] = alike.get((p, self.tags[k]), 0) + 1
        place, seen, above = [0] * n, [0] * n, [(0, 0)] * n
        for k in range(1, n):
            p = self.parents[k]
            depth[k] = depth[p] + 1
            above[k] = (above[p][0] + self.signs[p][0], above[p][1] + self.signs[p][1])
            place[k] = seen[p]
            seen[p] += 1
        self.own, self.size = own, size
        parents = [max(0, p) for p in self.parents]
        siblings = np.array([children[p] for p in parents], float)
        s, b = np.array(size, float), np.array(below, float)
        same = np.array([alike.get((p, t), 0) for p, t in zip(self.parents, self.tags, strict=True)], float)
        return np.stack([
            np.array(depth, float), np.log1p(s), np.array(link) / (s + 1), np.log1p(s / b), np.array(mark) / (s + 1) * 100, np.log1p(b),
            siblings, same / np.maximum(siblings, 1), np.array(place) / np.maximum(siblings, 1), s / (s[0] + 1),
            *np.array(self.signs, float).T, *np.array(above, float).T,
        ], axis=1)

    def labels(self) -> list[float | None]:
        """1 for nodes that the page's own names mark as main text, 0 for those marked otherwise, None for the rest."""
        out: list[float | None] = [None]
        for k in range(1, len(self.parents)):
            above, (good, bad) = out[self.parents[k]], self.signs[k]
            out.append(0.0 if bad or above == 0 else 1.0 if good or above == 1 else None)
        return out

    def main_text(self, odds: np.ndarray) -> str:
        """The text under nodes kept by the best choice in which nothing below a dropped node is kept.

        A node's log odds, with half of its parent's, count with its own text and half
        of the text below it.
        """
        if all(tag in OUTER or tag == "#text" for tag in self.tags):  # a page without blocks is all text
            return " ".join(t for _, t in self.texts if t)
        n = len(self.parents)
        odds = odds + odds[[max(0, p) for p in self.parents]] / 2
        gain = [o * (own + size) / 2 for o, own, size in zip(odds.tolist(), self.own, self.size, strict=True)]
        for k, tag in enumerate(self.tags):
            if tag in OUTER:
                gain[k] = 0.0
        for k in range(n - 1, 0, -1):
            if gain[k] > 0:
                gain[self.parents[k]] += gain[k]
        kept = [True] * n
        for k in range(1, n):
            kept[k] = kept[self.parents[k]] and (gain[k] > 0)
        return " ".join(t for k, t in self.texts if t and kept[k])


class Trees:
    """The trees of a fitted model as arrays, for use on rows of features."""

    def __init__(self, model: GBTClassificationModel) -> None:
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            nodes: list[list[float]] = []
            self._add(tree._call_java("rootNode"), nodes)
            self.trees.append((weight, np.array(nodes)))

    def _add(self, node, nodes: list[list[float]]) -> int:
        k = len(nodes)
        nodes.append([0, np.inf, k, k, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[k][:2] = [split.featureIndex(), split.threshold()]
            nodes[k][2] = self._add(node.leftChild(), nodes)
            nodes[k][3] = self._add(node.rightChild(), nodes)
        return k

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for weight, tree in self.trees:
            at = np.zeros(len(rows), int)
            while True:
                node = tree[at]
                to = np.where(rows[each, node[:, 0].astype(int)] <= node[:, 1], node[:, 2], node[:, 3]).astype(int)
                if (to == at).all():
                    break
                at = to
            total += weight * tree[at, 4]
        return 2 * total


def fit_node_trees(pages: DataFrame, sample_pages: int = 300, rounds: int = 12, id_col: str = "page_id", html_col: str = "html") -> Trees:
    """Fit the trees on nodes that pages name themselves (``article``, ``nav``, ``class="ad"`` ...).

    Each labelled node counts once more, at a fifth, with all names hidden, so that
    the shape of a node decides where names don't.  At most ``sample_pages`` pages are used,
    those whose ids have the smallest hashes, and ``EXAMPLES``.
    """

    def labelled(sources: list[str]) -> list[tuple[list[float], float, float]]:
        rows = []
        for page in map(Page, sources):
            for x, y in zip(page.features().tolist(), page.labels(), strict=True):
                if y is not None:
                    rows += [(x, y, 1.0), ([*x[:-4], 0.0, 0.0, 0.0, 0.0], y, 0.2)]
        return rows

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := labelled(batch["html"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["x", "label", "weight"])

    schema = "x array<double>, label double, weight double"
    examples = labelled(list(EXAMPLES))
    sample = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"), F.xxhash64(id_col).alias("h")).orderBy("h", "html").limit(sample_pages)
    rows = sample.select("html").mapInArrow(nodes, schema)
    rows = rows.unionByName(pages.sparkSession.createDataFrame(examples, schema).withColumn("weight", F.col("weight") * EXAMPLE_WEIGHT))
    rows = rows.select(array_to_vector("x").alias("features"), "label", "weight").coalesce(2)
    return Trees(GBTClassifier(maxIter=rounds, maxDepth=5, stepSize=0.3, seed=1, weightCol="weight").fit(rows))


def extract_main_text(pages: DataFrame, trees: Trees | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but ``html_col``, and the page's main text as ``text`` (replacing a column of that name).

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by one.  Null and empty pages have the empty text.
    ``trees`` default to trees fitted on the pages themselves.
    """
    trees = trees or fit_node_trees(pages, id_col=id_col, html_col=html_col)
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text")]
    names = [f"c{k}" for k in range(len(kept))]
    rows = pages.select(*[F.col(c).alias(n) for c, n in zip(kept, names, strict=True)], F.coalesce(html_col, F.lit("")).alias("text"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for start in range(0, len(batch), 500):
                some = [Page(x) for x in batch["text"][start : start + 500].to_pylist()]
                rows = [p.features() for p in some]
                odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(x) for x in rows])[:-1])
                texts += [p.main_text(o) for p, o in zip(some, odds, strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], pa.array(texts, pa.string())], [*names, "text"])

    return rows.mapInArrow(extracted, rows.schema).toDF(*kept, "text")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
