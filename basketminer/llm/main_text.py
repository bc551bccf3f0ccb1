"""The main text of web pages.

A page becomes flat text blocks. A decision tree keeps or drops each by its own
word count and link density, those of its neighbours, and its place in the page.
The tree is grown from the small labelled pages below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.html_blocks import Block, page_blocks
from basketminer.llm.text_rows import map_batches, wider_schema
from basketminer.sources.tables import read_table

# Invented pages; a block of main text begins with the mark.
MARK = "§"
LABELLED_PAGES = [
    """<head><title>River levels</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>
    <div class="ad">New boots for every kind of weather, now in all our shops across the whole country.</div>
    <article><h1>§River levels fall</h1><p>§The river fell by half a metre over the weekend, the water board said on Monday morning.</p>
    <p>§It is calm.</p><p>§Boats may pass the <a href=/lock>upper lock</a> again from Tuesday, and the ferry keeps its summer times.</p>
    <div class="ad">Cheap tickets.</div><p>§No rain is due.</p></article><footer>© Water board · All rights reserved</footer></body>""",
    """<body><header><a href=/>The Daily Loaf</a><p>Fresh news about bread</p></header><main><h1>§Rye starter</h1>
    <p>§Mix flour and water in equal parts and leave the jar in a warm place for a day.</p><ul><li>§rye flour</li><li>§water</li></ul>
    <p>§Feed it daily.</p><aside><h3>More recipes</h3><p>Our readers also liked the long read about old ovens in village squares.</p></aside>
    <section class="comments"><h2>Comments</h2><p>I tried this last week and the bread was the best that I have ever made, thank you!</p></section></main>
    <div id="cookie-notice">We use cookies to make this site better for you. <a href=/c>Read more</a></div></body>""",
    """<body><div><a href=/a>Start</a> <a href=/b>Products</a> <a href=/c>Contact</a></div>
    <div><h1>§Repairing a gate</h1><p>§A gate that drags usually has a loose upper hinge, so tighten its screws before anything else.</p>
    <p>§If the post itself leans, dig out the soil on one side, set the post upright and pack gravel around it.</p>
    <p>§See the <a href=/h>list of hinges</a>.</p>
    <p>§Then oil the latch and check that the gate swings freely over its whole path without touching the ground.</p></div>
    <div><a href=/x>Ten sheds you can build</a></div><div>Next: <a href=/y>Which fence is right for you</a></div>
    <div>Most read: <a href=/z>How deep should a post go</a></div>
    <form><p>Send us your question and we will answer it</p><label>Name</label></form><p><a href=/t>Terms</a> <a href=/p>Privacy</a></p></body>""",
    """<body><div class="menu"><a href=/1>One</a></div><div><a href=/5>Visit</a></div><div><a href=/6>Our collection of maps</a></div>
    <div><a href=/7>Friends of the museum and how to become one</a></div><div><a href=/8>Press</a></div><div><p>§The museum opens a new hall for early maps on the first of May.</p>
    <p>§Book <a href=/b>a guided tour</a> early.</p>
    <p>§Entry is free for children, and guided tours in three languages leave from the main stairs every hour.</p></div>
    <div>More: <a href=/2>Maps of the north</a></div><div>See also <a href=/3>all exhibitions</a> <a href=/4>Shop</a></div></body>""",
    """<body><article><header><h1>§Night trains</h1></header><p>§Two new lines start.</p><blockquote>§We waited years for this.</blockquote>
    <p>§<a href=/plan>The full plan of both lines</a></p><p>§<a href=/m>A map</a></p>
    <section id="social-history"><p>§Trains like these once carried half of the country to the sea every summer.</p><p>§Few remain.</p></section>
    <p class="legal">§Dogs travel free if they stay on the floor of the carriage.</p><div class="tags-list"><a href=/1>Trains</a> <a href=/2>Night</a></div>
    <ul class="social"><li><a href=/f>Post this</a></li><li><a href=/g>Mail it</a></li></ul><table><tr><td>§North line</td><td>§21:40</td></tr></table><div class="share"><a href=/s>Share</a></div>
    <div class="newsletter">Get our best stories in your inbox every week</div></article><div class="related"><p>Read also</p></div></body>""",
    """<body><div><a href=/>Home</a></div><div><a href=/w>Weather for the whole coast</a></div>
    <p>§High water comes an hour later than usual tonight, and the lower road will stay closed until the morning.</p>
    <p>§The <a href=/f>ferry to the islands</a> runs.</p><p>§Drivers should take the bridge, where one lane is open in each direction for now.</p>
    <div><a href=/o>Older reports</a></div></body>""",
    """<body><nav><a href=/>Home</a></nav><main><h1>§Books on bees</h1><p>§These are the books that our members lend most often.</p>
    <ul><li>§<a href=/1>The quiet hive</a></li><li>§<a href=/2>A year among wild bees and the people who follow them</a></li>
    <li>§<a href=/3>Honey</a></li><li>§<a href=/4>Wax and how to work it</a></li></ul><p>§<a href=/5>The whole list</a></p>
    <ul class="social-links"><li><a href=/6>Send to a friend</a></li><li><a href=/7>Print</a></li></ul></main></body>""",
]


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row per block: words and link density of the block, the one before and the one after, then its place."""
    size = np.array([[b.words, b.link_words / b.words] for b in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), size, np.zeros((1, 2))])
    place = np.array([[b.article, b.aside, b.heading, b.hint] for b in blocks], float).reshape(-1, 4)
    return np.hstack([size, around[:-2], around[2:], place])


@dataclass(frozen=True)
class Tree:
    """A leaf's decision, or a test of one feature with the trees below and above its limit."""

    keep: bool = False
    feature: int = -1
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.keep)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.below.decide(rows[low]), self.above.decide(rows[~low])
        return out


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5, least: int = 2) -> Tree:
    """Splits where the Gini impurity falls most, down to pure or small leaves."""
    keep = Tree(keep=bool(labels.mean() >= 0.5))
    if depth == 0 or labels.all() or not labels.any():
        return keep
    impurity = lambda y: 2 * len(y) * y.mean() * (1 - y.mean())
    best = (impurity(labels) - 1e-9, -1, 0.0)
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, k] <= limit
            if least <= low.sum() <= len(low) - least:
                best = min(best, (impurity(labels[low]) + impurity(labels[~low]), k, float(limit)))
    if best[1] < 0:
        return keep
    low = rows[:, best[1]] <= best[2]
    return Tree(False, best[1], best[2], grow_tree(rows[low], labels[low], depth - 1, least),
                grow_tree(rows[~low], labels[~low], depth - 1, least))


def fit_block_tree(pages: list[str] | None = None) -> Tree:
    """The tree for pages whose main blocks begin with the mark; by default the labelled pages of this module."""
    rows, labels = [], []
    for page in LABELLED_PAGES if pages is None else pages:
        marked = page_blocks(page)
        rows.append(block_features(marked))
        labels += [b.text.startswith(MARK) for b in marked]
    return grow_tree(np.vstack(rows), np.array(labels))


def main_text(page: str | None, tree: Tree) -> str:
    """The page's main blocks in page order, joined by line feeds; empty for null, empty and all-boilerplate pages."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, keep in zip(blocks, tree.decide(block_features(blocks))) if keep)


def extract_main_text(pages: DataFrame, tree: Tree, kept: list[str], html_col: str = "html") -> DataFrame:
    """The ``kept`` columns of every page row with its main ``text`` and ``n_chars``, its length in code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(kept))), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"])

    return map_batches(pages.select(*kept, F.col(html_col).alias("_html")), run, wider_schema(pages, kept, "text string, n_chars long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, text, n_chars for the whole ``pages`` table."""
    return extract_main_text(read_table(spark, tables_dir, "pages"), fit_block_tree(), ["page_id", "url"])
