"""Main text of web pages, from their markup and from what repeats across the pages of a host.

The blocks of a page are sorted by where they stand: in an article, in a
template part (menus, headers, footers, sidebars, notices, adverts, forms,
comments) or in neither.  The pages of a host are then read as one stream of
words, and a suffix array over it finds long runs of words that stand on
several pages.  Blocks that the markup leaves open are boilerplate where such
runs cover them, beside an article as on a page without one, so a template's
text is found even where its markup says nothing, and text outside a teaser's
article is kept.  The text of an article is never removed, and repeating it
makes no other block boilerplate: articles quote each other.  A large host is
read in parts; the pages of its runs are counted over all parts beforehand.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.common import BROADCAST_ROWS
from kosha.llm.url_filter import host_of
from kosha.session import materialize

#: Words that a run needs to count as repeated, and the share of a block that runs must cover.
RUN_WORDS, COVERED = 8, 0.8
#: A page that shares more of its text than this with other pages is a copy of them: what only its copies share is text.
COPY = 0.8
#: Text on more than half of a host's pages, and on this many at least, is its template and no copied text.
TEMPLATE_PAGES = 10
#: Pages read as one stream; a host with more is dealt into parts of about this size.
STREAM_PAGES = 400
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<svg\b[^>]*/>|<(script|style|noscript|template|svg|textarea|select|iframe)\b.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TEMPLATE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head", "title"}
#: Whole class names, ids and roles of template parts.
TEMPLATE_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|global|main|primary|secondary|top|bottom|cookie|social)[_-])?"
    r"(?:nav\w*|menu\w*|header|footer|side-?bar|ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|newsletter|"
    r"subscribe|share|sharing|social|comments?|replies|disqus|breadcrumbs?|related|pop-?up|modal|widget)"
    r"(?:[_-](?:area|bar|box|links|list|section))?(?!\S)", re.I)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none", re.I)
ARTICLE, OTHER, BOILERPLATE = 2, 1, 0
#: Inside a part that is boilerplate by its name alone; such a part may still hold the first article of a page.
NAMED_PART = -1


def blocks_of(page: str) -> list[tuple[str, int]]:
    """The text blocks of a page in order, white space made even, each with the kind of place it stands in."""
    found: list[tuple[str, int]] = []
    text: list[str] = []
    open_: list[tuple[str, int]] = []  # open elements that change the kind of place, with the kind before
    depth: dict[str, int] = {}  # same-named elements inside them
    kind, seen = OTHER, False  # seen: an article has begun

    def close() -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            found.append((block, max(kind, BOILERPLATE)))
        text.clear()

    for m in TOKEN.finditer(page):
        name = m[3]
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        name = name.lower()
        if name in INLINE and not HIDDEN.search(m[4]):
            if name == "br":
                text.append(" ")
            if not open_ or open_[-1][0] != name:
                continue
        if name not in INLINE:
            close()
        if m[2]:
            if open_ and open_[-1][0] == name:
                if depth[name]:
                    depth[name] -= 1
                else:
                    close()
                    kind = open_.pop()[1]
                    depth = {n: 0 for n, _ in open_}
            elif any(n == name for n, _ in open_) and name not in INLINE:
                close()  # unclosed parts inside end with what holds them
                while open_[-1][0] != name:
                    kind = open_.pop()[1]
                kind = open_.pop()[1]
                depth = {n: 0 for n, _ in open_}
            continue
        if name in VOID or m[4].endswith("/"):
            continue
        names = " ".join(a or b or c for a, b, c in NAMED.findall(m[4]))
        if kind == BOILERPLATE or HIDDEN.search(m[4]) or (name in TEMPLATE and not (name == "header" and kind == ARTICLE)):
            new = BOILERPLATE  # but the header of an article holds its title
        elif name in ("article", "main"):
            new = NAMED_PART if kind == NAMED_PART and seen else ARTICLE
        else:
            new = NAMED_PART if name not in ("html", "body") and TEMPLATE_NAMES.search(names) else kind
        seen |= new == ARTICLE
        if new != kind:
            close()
            open_.append((name, kind))
            depth[name] = 0
            kind = new
        elif open_ and open_[-1][0] == name:
            depth[name] += 1
    close()
    return found


def pages_with_run(words: np.ndarray, page: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """On how many pages the ``run`` words from each place of a stream stand; 0 where the page ends before them.

    Places are ranked by one word, then by two, four and so on, as in a suffix
    array that is sorted only as deep as the runs are long.
    """
    n, rank, width = len(words), words.astype(np.int64), 1
    while width < run:
        step = min(width, run - width)
        ahead = np.full(n, -1, np.int64)
        ahead[:max(0, n - step)] = rank[step:]
        rank = np.unique(rank * (max(n, int(rank.max(initial=0))) + 2) + ahead + 1, return_inverse=True)[1]
        width += step
    inside = np.zeros(n, bool)
    inside[:max(0, n - run + 1)] = page[:max(0, n - run + 1)] == page[run - 1:]
    width = int(page.max(initial=0)) + 1
    once = np.unique(rank[inside] * width + page[inside]) // width
    return np.where(inside, np.bincount(once, minlength=n + 1)[rank], 0)


def kept_blocks(sizes: list[int], pages: list[int], host_pages: int) -> list[bool]:
    """Which blocks of a page are its text, from their words and the number of pages each stands on.

    Usually those that stand on no other page.  A copy has little text of its
    own; its text is then what stands on the fewest pages.
    """
    template = [n >= TEMPLATE_PAGES and n > host_pages / 2 for n in pages]
    if all(template):
        template = [False] * len(pages)
    total = sum(size for size, t in zip(sizes, template) if not t)
    most = own = 0
    for n, size in sorted((n, size) for n, size, t in zip(pages, sizes, template) if not t):
        if n > most and most and own >= (1 - COPY) * total:
            break
        most, own = n, own + size
    return [n <= most and not t for n, t in zip(pages, template)]


def _stream(blocks: list[list[tuple[str, int, list[str]]]]) -> tuple[np.ndarray, ...]:
    """Words outside articles as one stream: their numbers, pages and blocks, the size of each block, the hash of each number."""
    number: dict[str, int] = {}
    judged = [(i, words) for i, found in enumerate(blocks) for _, kind, words in found if kind != ARTICLE]
    size = np.array([len(words) for _, words in judged], int)
    block = np.repeat(np.arange(len(judged)), size)
    stream = np.array([number.setdefault(w, len(number)) for _, words in judged for w in words], int)
    return stream, np.array([i for i, _ in judged], int)[block], block, size, pd.util.hash_array(
        np.array(list(number), object), categorize=False)


def _split(pages: list[str]) -> list[list[tuple[str, int, list[str]]]]:
    return [[(text, kind, text.split()) for text, kind in blocks_of(page)] for page in pages]


def _run_hashes(words: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Hash of the ``run`` words from each place of a stream of word hashes; the last places have none and get 0."""
    found = np.zeros(len(words), np.uint64)
    whole = max(0, len(words) - run + 1)
    for k in range(run if whole else 0):
        found[:whole] = (found[:whole] ^ (found[:whole] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + whole]
    return found.view(np.int64)


def runs_of(pages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Page, hash, and whether the markup leaves its place open, of every run outside articles; once for each page."""
    blocks = _split(pages)
    stream, page, block, _, hashes = _stream(blocks)
    kinds = np.array([kind for found in blocks for _, kind, _ in found if kind != ARTICLE], int)
    unsettled = np.r_[0, np.cumsum(kinds[block] == OTHER)]
    at = np.flatnonzero(page[:max(0, len(page) - RUN_WORDS + 1)] == page[RUN_WORDS - 1:])
    rows = pd.DataFrame({"page": page[at], "run": _run_hashes(hashes[stream])[at],
                         "open": unsettled[at + RUN_WORDS] > unsettled[at]})
    rows = rows.groupby(["page", "run"], as_index=False, sort=False)["open"].max()
    return rows["page"].to_numpy(), rows["run"].to_numpy(), rows["open"].to_numpy(bool)


def main_text(pages: list[str], host_pages: int = 0, known: pd.Series | None = None) -> list[str]:
    """Main texts of the pages of one host.

    Where these are only a part of its pages, ``host_pages`` is the number of
    all, and ``known`` has the pages that repeated runs stand on by their hash.
    """
    blocks = _split(pages)
    stream, page, block, size, hashes = _stream(blocks)
    runs = pages_with_run(stream, page)
    if known is not None and len(known):
        everywhere = known.reindex(_run_hashes(hashes[stream]), fill_value=0).to_numpy()
        runs = np.where(runs > 0, np.maximum(runs, everywhere), 0)
    on = np.zeros(len(block), int)  # pages that the most common run over each word stands on
    for k in range(min(RUN_WORDS, len(on))):
        np.maximum(on[k:], runs[:len(on) - k], out=on[k:])
    share = np.bincount(block, on > 1, len(size)) / np.maximum(size, 1)
    middle = on[np.lexsort((on, block))][np.cumsum(size) - size + size // 2] if len(on) else on
    stands = iter(np.where(share >= COVERED, middle, 1).tolist())
    texts = []
    for found in blocks:
        places = [1 if kind == ARTICLE else next(stands) for _, kind, _ in found]
        text = [(t, kind, len(words), n) for (t, kind, words), n in zip(found, places) if kind != BOILERPLATE]
        kept = kept_blocks([b[2] for b in text], [b[3] for b in text], max(host_pages, len(pages)))
        texts.append("\n\n".join(t for (t, kind, _, _), keep in zip(text, kept) if keep or kind == ARTICLE))
    return texts


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 stream: int = STREAM_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a NULL or empty page has an empty text.

    Pages without a host are read together.  A host with more than ``stream``
    pages is dealt into parts by the hash of the page id; every part is told
    which of its runs stand on pages of other parts.  Repeated rows are
    returned each.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("html"), host_of(F.col(url_column)).alias("host"))

    def small(hosts: DataFrame) -> DataFrame:  # broadcast, so that the pages themselves are shuffled only once
        return F.broadcast(hosts) if hosts.count() <= BROADCAST_ROWS else hosts

    large = small(materialize(rows.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).where(F.col("host_pages") > stream)
                        .withColumn("parts", F.ceil(F.col("host_pages") / stream)), "large_hosts"))
    part = F.pmod(F.xxhash64("page_id"), F.coalesce("parts", F.lit(1))).alias("part")
    none = F.lit(0).cast("long")  # not NULL: pandas would turn the column into floats, which hold no 64-bit hash
    dealt = rows.join(large, "host", "left").select(
        "host", part, F.coalesce("host_pages", none).alias("host_pages"), "page_id", "url", "html", none.alias("run"))

    def with_open_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            is_open = [any(kind == OTHER for _, kind in blocks_of(page)) for page in batch["html"]]
            yield batch.loc[is_open, ["host"]].drop_duplicates()

    # where the markup settles every block of a host, its runs decide nothing and needn't be counted
    unsettled = small(materialize(rows.join(large, "host").select("host", "html").mapInPandas(with_open_blocks, "host string")
                                  .distinct().join(large, "host"), "unsettled_hosts"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The pages of every run in a batch, counted; ``part`` is -1 where the markup settles its place."""
        for batch in batches:
            for start in range(0, len(batch), stream):
                some = batch.iloc[start:start + stream]
                page, run, is_open = runs_of(some["html"].tolist())
                found = pd.DataFrame({"host": some["host"].to_numpy()[page], "run": run,
                                      "part": np.where(is_open, some["part"].to_numpy()[page], -1)})
                yield found.groupby(["host", "run", "part"], as_index=False, sort=False).size().rename(columns={"size": "n"})

    # rows without a page: a repeated run, and in host_pages the pages it stands on;
    # only parts where the markup leaves a run's place open have to know about it
    repeated = (rows.join(unsettled, "host").select("host", part, "html").mapInPandas(runs, "host string, run long, part long, n long")
                .groupBy("host", "run").agg(F.sum("n").alias("n"), F.collect_set(F.when(F.col("part") >= 0, F.col("part"))).alias("part"))
                .where(F.col("n") > 1).select(
                    "host", F.explode("part").alias("part"), F.col("n").alias("host_pages"), none.alias("page_id"),
                    F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "run"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Read the sorted rows of a task one host part at a time."""
        held: list[pd.DataFrame] = []

        def result() -> pd.DataFrame:
            rows = pd.concat(held, ignore_index=True)
            whole, told = rows[rows["html"].notna()], rows[rows["html"].isna()]
            known = pd.Series(told["host_pages"].to_numpy(), told["run"].to_numpy())
            return whole[["page_id", "url"]].assign(
                text=main_text(whole["html"].tolist(), int(whole["host_pages"].max()), known))

        for batch in batches:
            for _, group in batch.groupby(["host", "part"], sort=False):
                if held and (held[-1][["host", "part"]].iloc[0] != group[["host", "part"]].iloc[0]).any():
                    yield result()
                    held.clear()
                held.append(group)
        if held:
            yield result()

    return (dealt.unionByName(repeated).repartition("host", "part").sortWithinPartitions("host", "part")
            .mapInPandas(texts, "page_id long, url string, text string"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
