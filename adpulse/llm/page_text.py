"""Main text of web pages: a linear-chain conditional random field over their leaf blocks."""

from __future__ import annotations

import html as markup
import math
import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import text_of
from adpulse.llm.page_blocks import Block, page_blocks

#: Elements that mark a page's article, by which pages label themselves.
LANDMARKS = ("article", "main")
#: Elements and class names that sites use for each part of a page.
CONTENT = (("article", "main", "section"), ("content", "article", "post", "entry", "story", "main", "body", "text"))
AROUND = {
    "menu": (("nav", "menu"), ("nav", "navbar", "menu", "navigation", "breadcrumb", "breadcrumbs", "links", "tabs")),
    "header": (("header",), ("header", "masthead", "top", "logo", "site-header", "topbar")),
    "notice": (("dialog",), ("notice", "cookie", "consent", "alert", "gdpr", "popup", "modal", "message")),
    "advert": (("ins",), ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner")),
    "sidebar": (("aside",), ("sidebar", "aside", "related", "widget", "rail", "recommended", "trending")),
    "form": (("form",), ("form", "subscribe", "newsletter", "login", "search", "signup")),
    "comments": ((), ("comments", "comment", "discussion", "respond", "replies", "reply", "reviews")),
    "footer": (("footer",), ("footer", "bottom", "copyright", "colophon", "site-footer", "legal")),
}

Labelled = list[tuple[Block, bool]]


class Model(NamedTuple):
    """Weight of each feature for a block to be main text, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    pairs: tuple[tuple[float, float], tuple[float, float]]


def label_by_landmark(blocks: list[Block]) -> Labelled | None:
    """Blocks within the page's article element are main text; None for a page without one."""
    labelled = [(b, any(t in b.around for t in LANDMARKS) and not b.around & {"nav", "aside", "footer", "form"}) for b in blocks]
    return labelled if any(main for _, main in labelled) else None


def label_by_length(blocks: list[Block]) -> Labelled:
    """The page's longer blocks as main text: a guess that only says which texts read like prose."""
    least = sorted(len(b.text) for b in blocks)[len(blocks) // 4]
    return [(b, len(b.text) >= least) for b in blocks]


def relaid(labelled: Labelled, rng: random.Random, bare: float = 0.0) -> Labelled:
    """The same texts in another layout, as other sites build theirs.

    The model then learns the names of many layouts instead of the one its sample happens
    to have. Each text is marked in the page's source, so labels are known. ``bare`` is the
    share of layouts whose article has no name at all, and of other parts that hold only text.
    """
    main = [b.text for b, is_main in labelled if is_main]
    other = [b.text for b, is_main in labelled if not is_main] or main[:1]

    def wrap(inner: str, tags: Sequence[str], names: Sequence[str]) -> str:
        tag = rng.choice(tags) if tags and rng.random() < 0.5 else "div"
        named = tag == "div" or rng.random() < 0.3
        return f'<{tag}{f""" {rng.choice(("class", "id"))}="{rng.choice(names)}" """ if named else ""}>{inner}</{tag}>'

    def block(text: str, is_main: bool, tags: Sequence[str]) -> str:
        tag = rng.choice(tags)
        body = f"{'+' if is_main else '-'}{markup.escape(text)}"
        return f"<{tag}>{body}</{tag}>"

    def part(kind: str) -> str:
        if kind == "menu":
            links = rng.sample(other, min(len(other), 6))
            return wrap("<ul>" + "".join(f"<li><a href='#'>-{markup.escape(t[:20])}</a></li>" for t in links) + "</ul>", *AROUND[kind])
        # Comments and sidebars hold prose too, so only their place tells them from the article.
        source = main if kind in ("comments", "sidebar") or rng.random() < 0.3 else other
        if bare and rng.random() < bare:
            return wrap(f"-{markup.escape(rng.choice(source))}", *AROUND[kind])
        return wrap("".join(block(rng.choice(source), False, ("p", "div", "span", "h3")) for _ in range(rng.randint(1, 3))), *AROUND[kind])

    body = [block(t, True, ("h1", "h2") if i == 0 else ("p", "p", "p", "p", "div", "li", "blockquote", "h2", "td")) for i, t in enumerate(main)]
    if rng.random() < 0.4:
        body.insert(rng.randrange(1, len(body) + 1), part(rng.choice(("advert", "sidebar", "form", "notice"))))
    tags, names = CONTENT
    if bare and rng.random() < bare:
        article = f"<div>{''.join(body)}</div>"
    else:
        article = wrap("".join(body), tags, names)
    if rng.random() < 0.3:
        article = wrap(article + (part("comments") if rng.random() < 0.5 else ""), ("main",), names)
    before = [part(k) for k in ("header", "menu", "notice", "advert", "sidebar") if rng.random() < 0.6]
    after = [part(k) for k in ("comments", "sidebar", "form", "advert", "notice", "footer") if rng.random() < 0.6]
    found = page_blocks(f"<body>{''.join(before)}{article}{''.join(after)}</body>")
    return [(b._replace(text=b.text[1:]), b.text[0] == "+") for b in found]


def fit(pages: list[Labelled], rounds: int = 150, decay: float = 1e-3) -> Model:
    """Maximise the conditional likelihood of the pages' labels by gradient ascent (Adam)."""
    pages = sorted(pages, key=len, reverse=True)
    index: dict[str, int] = {}
    for page in pages:
        for block, _ in page:
            for f in block.features:
                index.setdefault(f, len(index))
    n, longest = len(pages), max(map(len, pages), default=0)
    if not longest:
        return Model({}, ((0.0, 0.0), (0.0, 0.0)))
    cell, column = zip(*[(p * longest + t, index[f]) for p, page in enumerate(pages) for t, (b, _) in enumerate(page) for f in b.features])
    cell, column = np.array(cell), np.array(column)
    truth = np.zeros((n, longest), int)
    for p, page in enumerate(pages):
        truth[p, : len(page)] = [main for _, main in page]
    real = np.arange(longest) < np.array([len(p) for p in pages])[:, None]
    theta, first, second = np.zeros(len(index) + 4), 0.0, 0.0
    steps = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][steps], truth[:, 1:][steps]), 1)
    for k in range(1, rounds + 1):
        pairs = theta[-4:].reshape(2, 2)
        one = np.bincount(cell, theta[column], n * longest).reshape(n, longest)
        score = np.stack([np.zeros_like(one), one], axis=2)
        ahead, back = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = score[:, t] + np.logaddexp(ahead[:, t - 1, :1] + pairs[0], ahead[:, t - 1, 1:] + pairs[1])
        for t in range(longest - 2, -1, -1):
            follow = back[:, t + 1] + score[:, t + 1]
            back[:, t] = np.where(real[:, t + 1, None], np.logaddexp(follow[:, :1] + pairs[:, 0], follow[:, 1:] + pairs[:, 1]), 0)
        total = np.logaddexp(*(ahead + back)[:, 0].T)
        chance = np.exp(np.minimum(ahead[..., 1] + back[..., 1] - total[:, None], 0)) * real
        both = ahead[:, :-1, :, None] + pairs + (score + back)[:, 1:, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(both, 0)) * steps[..., None, None]).sum(axis=(0, 1))
        slope = np.bincount(column, ((truth - chance) * real).reshape(-1)[cell], len(index))
        slope = np.concatenate([slope, (seen - expected).reshape(-1)]) / n - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta = theta + 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.999**k)) + 1e-8)
    pairs = theta[-4:].tolist()
    return Model({f: float(theta[i]) for f, i in index.items()}, ((pairs[0], pairs[1]), (pairs[2], pairs[3])))


def train(pages: DataFrame, html_col: str = "html", sample: int = 200, layouts: int = 4) -> Model:
    """Learn from about ``sample`` pages that mark their article by an element, and ``layouts`` relaid copies of each.

    Where no page does, the texts of any pages are relaid: a page's longer blocks take the place of
    an article and the others go around it, so the layouts' labels are still known. Only the relaid
    copies are learned from then.

    The sample is chosen by a hash of the page, so it is the same in every run. Pages of
    over 300 blocks are left out of it.
    """
    html = pages.select(text_of(html_col).alias("html"))
    rng, found = random.Random(7), []
    for blocks in _sampled(html.where(F.lower("html").rlike("<(article|main)[ >]")), sample):
        labelled = label_by_landmark(blocks)
        if labelled:
            found += [labelled, *[relaid(labelled, rng) for _ in range(layouts)]]
    if not found:
        for blocks in _sampled(html, sample):
            found += [relaid(label_by_length(blocks), rng, bare=0.5) for _ in range(layouts)]
    return fit(found)


def _sampled(html: DataFrame, sample: int) -> list[list[Block]]:
    """The blocks of about ``sample`` pages."""
    part = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) / (1 << 30)
    rows = html.where(part < sample / max(html.count(), 1)).where(F.length("html") < 1_000_000).limit(2 * sample).collect()
    return [blocks for blocks in map(page_blocks, sorted(r["html"] for r in rows)) if 0 < len(blocks) <= 300]


def main_blocks(model: Model, blocks: list[Block]) -> list[str]:
    """Texts of the blocks that the most likely labelling (Viterbi) calls main text."""
    (stay_out, enter), (leave, stay_in) = model.pairs
    out, inside, chosen = 0.0, -math.inf, []
    weight = model.weights.get
    for i, block in enumerate(blocks):
        own = sum(weight(f, 0.0) for f in block.features)
        if not i:
            out, inside = 0.0, own
            chosen.append((0, 1))
            continue
        to_out, to_in = (out + stay_out, inside + leave), (out + enter, inside + stay_in)
        chosen.append((int(to_out[1] > to_out[0]), int(to_in[1] > to_in[0])))
        out, inside = max(to_out), max(to_in) + own
    state, main = int(inside > out), []
    for block, before in zip(reversed(blocks), reversed(chosen)):
        if state:
            main.append(block.text)
        state = before[state]
    return main[::-1]


def extract_text(
    pages: DataFrame, model: Model, id_col: str = "page_id", html_col: str = "html", keep_cols: Sequence[str] = ("url",)
) -> DataFrame:
    """One row per page: ``id_col``, ``keep_cols`` and ``text`` (its main blocks, one per line).

    Character references are decoded and white space within a block becomes one space. NULL
    or empty html, and pages without main text, give an empty text. NULL ids and repeated rows
    are kept; no rows give no rows; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    names = [id_col, *keep_cols]
    rows = pages.select(text_of(html_col).alias("html"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_blocks(shared.value, page_blocks(h))) for h in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[1:]], ["text", *batch.schema.names[1:]])

    schema = ", ".join(["text string", *[f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]])
    found = rows.mapInArrow(run, schema)
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "text")
