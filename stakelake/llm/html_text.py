"""The main text of web pages, by a tree-structured graphical model over the page's elements.

Every block element and every run of text is a node that is either main text or not. Evidence at a
node comes from the words of its class and id, its length, punctuation and links; potentials
between parent and child, one table for each tag, tie it to its neighbours. Messages go up from the leaves to the root and down
again (sum-product), which gives each node's exact marginal. Both kinds of potentials are counted
on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from stakelake.llm.common import map_arrow
from stakelake.llm.html_examples import labelled_pages

HIDDEN = frozenset("script style template noscript head title textarea select svg math iframe object canvas audio video".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output progress "
    "q ruby rt rp s samp small span strike strong sub sup time tt u var wbr br input link meta source track".split()
)
#: What a head can hold. Any other tag ends it, as its own end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a start tag closes first, if they are the innermost of their kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table tbody thead tfoot".split())
#: Letters of a name's word that count, so that "comment" and "comments" are the same evidence.
NAMED = 5
#: Potentials of kinds of nodes that no labelled page has: mostly as the parent.
UNSEEN = (0.9, 0.1, 0.1, 0.9)
_WORD = re.compile(r"[a-z]+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class PageTree(HTMLParser):
    """The nodes of a page, parents first: their parent, evidence and, for runs of text, the text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.evidence, self.texts = [-1], [["tag html"]], [None]
        self.labels = [False]
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.hidden: list[str] = []
        self.run: list[str] = []
        self.link_chars = self.links = 0
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._end_run()

    def _node(self, evidence: list[str], text: str | None) -> int:
        parent = self.stack[-1][1]
        self.parents.append(parent)
        self.evidence.append(evidence)
        self.texts.append(text)
        self.labels.append(self.labels[parent])
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            linked = self.link_chars / len(text)
            marks = sum(map(text.count, ".,;:?!"))
            self._node(
                [
                    f"in {self.stack[-1][0]}",
                    f"length {min(8, int(math.log2(len(text))))}",
                    f"marks {min(4, marks)}",
                    f"{self.stack[-1][0]} linked {0 if not linked else 1 if linked < 0.5 else 2}",
                ],
                text,
            )
        self.run, self.link_chars = [], 0

    def _leave_head(self, tag: str) -> None:
        """End an open head before a tag of the body. Its own end tag and <body> also end what is left
        open in it, except templates, which may hold whole pages."""
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden = []
        elif tag in ("head", "body") and self.hidden[:1] == ["head"] and "template" not in self.hidden:
            self.hidden = []

    def handle_starttag(self, tag, attrs):
        if tag != "head":
            self._leave_head(tag)
        if self.hidden:
            if tag != "head" and (tag == self.hidden[-1] or self.hidden == ["head"] and tag in HIDDEN):
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            self.hidden.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.run.append(" ")
            return
        self._end_run()
        if self.stack[-1][0] == "p":
            self.stack.pop()
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] in CLOSES.get(tag, ()):
                del self.stack[k:]
                if tag != "tr" or self.stack[-1][0] != "tr":
                    break
            elif self.stack[k][0] in LISTS:
                break
        if tag in VOID:
            return
        given = dict(attrs)
        named = set(_WORD.findall(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower()))
        parts = sorted({w[:NAMED] for w in named})
        node = self._node([f"tag {tag}", *(f"name {w}" for w in parts)], None)
        if "data-main" in given:
            self.labels[node] = given["data-main"] == "1"
        self.stack.append((tag, node))

    def handle_startendtag(self, tag, attrs):
        if tag in INLINE or tag in VOID:
            self.handle_starttag(tag, attrs)
            self.links -= tag == "a"
        elif tag in ("svg", "math"):  # not HTML themselves: the slash closes them
            self._leave_head(tag)
        else:  # HTML has no such elements: the slash means nothing
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            elif tag == "head":
                self._leave_head(tag)
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                self._end_run()
                del self.stack[k:]
                self.links = 0
                break

    def handle_data(self, data):
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.run.append(data)
            if self.links:
                self.link_chars += len(data)


class ContentModel:
    """Node evidence and parent-child potentials, counted on labelled pages."""

    def __init__(self, pages: list[str]):
        seen, totals = (Counter(), Counter()), [1.0, 1.0]
        steps: dict[str, list[list[float]]] = {}  # by kind of child: [parent's label][child's label]
        for html in pages:
            tree = PageTree(html)
            for (kind, *evidence), label, parent in zip(tree.evidence, tree.labels, tree.parents, strict=True):
                seen[label].update(evidence)
                totals[label] += 1
                if parent >= 0:
                    count = steps.setdefault(kind, [[0.3, 0.1], [0.1, 0.3]])
                    count[tree.labels[parent]][label] += 1
        odds = lambda e: (seen[1][e] + 0.5) / (totals[1] + 1) / ((seen[0][e] + 0.5) / (totals[0] + 1))
        self.odds = {e: odds(e) for e in seen[0] | seen[1]}
        self.steps = {kind: [n / sum(row) for row in count for n in row] for kind, count in steps.items()}

    def marginals(self, tree: PageTree) -> list[float]:
        """The probability of each node to be main text."""
        odds, parents = self.odds, tree.parents
        own = [math.prod([odds.get(e, 1.0) for e in evidence[1:]]) for evidence in tree.evidence]
        steps = [self.steps.get(evidence[0], UNSEEN) for evidence in tree.evidence]
        bound = lambda x: min(1e100, max(1e-100, x))
        own[0] = 0.0  # the page as a whole is not main text
        up = [1.0] * len(own)  # messages to the parent, as odds
        for k in range(len(own) - 1, 0, -1):
            stay, enter, leave, keep = steps[k]
            up[k] = (leave + keep * own[k]) / (stay + enter * own[k])
            if parents[k]:
                own[parents[k]] = bound(own[parents[k]] * up[k])
        belief = own
        for k in range(1, len(own)):
            stay, enter, leave, keep = steps[k]
            above = belief[parents[k]] / up[k]  # the parent's odds without this child's message
            belief[k] = bound(own[k] * (enter + keep * above) / (stay + leave * above))
        return [x / (1 + x) for x in belief]

    def main_text(self, html: str) -> str:
        tree = PageTree(html)
        return "\n\n".join(t for t, p in zip(tree.texts, self.marginals(tree), strict=True) if t and p >= 0.5)


def extract_main_text(
    pages: DataFrame, examples: list[str] | None = None, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """All columns but the HTML, with the page's main text added or replaced.

    White space inside a block is one space, and blocks are joined by an empty line. A null or empty
    page, or one without main text, gives an empty text. `examples` are labelled pages to train on
    (see `html_examples`), by default made-up ones.
    """
    model = ContentModel(examples or labelled_pages())
    kept = pages.select(*[f"`{c}`" for c in pages.columns if c not in (html_col, text_col)], html_col)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [model.main_text(h or "") for h in batch.column(batch.num_columns - 1).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], text_col]
        )

    schema = kept.drop(html_col).selectExpr("*", f"'' AS `{text_col}`").schema
    return map_arrow(kept, step, schema)
