"""Main content extraction: select the blocks of a page that make up its article.

Each block has a *repeat rate*: the fraction of the host's other pages that also contain it.
Articles get quoted and republished, so text with a low repeat rate may still be article content,
and body paragraphs are only dropped as boilerplate if most pages repeat them.
"""

from collections import Counter
from itertools import chain, groupby

import numpy as np

from pedalflow.llm.html_blocks import Block

_REPUBLISHED_THRESHOLD = 0.1
_IN_BODY_REPEAT_THRESHOLD = 0.6
# Only override explicit <article> markup if the host has several pages and nearly all repeat a block.
_SHARE_IN_ARTICLE, _SEVERAL_PAGES = 0.9, 6
_MIN_MENU_ITEMS = 3


def select_article_blocks(
    blocks: list[Block], repeat_rates: np.ndarray, host_pages: int
) -> list[Block]:
    """Return the article's blocks in page order."""
    if not blocks:
        return []
    # Columnar view of the blocks: one array per field, with text replaced by its length.
    page = Block(
        *map(np.array, zip(*((len(block.text), *block[1:]) for block in blocks)))
    )
    eligible = ~page.furniture
    for link_run in _find_runs(eligible & page.mostly_links):
        eligible[link_run] = len(link_run) < _MIN_MENU_ITEMS
    if (eligible & page.in_main).any():
        eligible &= page.in_main

    # If every page has the same article, no text is unique and selection must rely on markup alone.
    has_enough_pages = host_pages >= _SEVERAL_PAGES
    selected = _select_by_article_tag(page, repeat_rates, eligible)
    if not selected.any():
        selected = _select_unique_runs(page, repeat_rates, eligible)
        if not selected.any() and not has_enough_pages:
            selected = _select_unique_runs(page, np.zeros_like(repeat_rates), eligible)
    elif has_enough_pages and (repeat_rates[selected] < _SHARE_IN_ARTICLE).any():
        selected &= repeat_rates < _SHARE_IN_ARTICLE
    return [blocks[i] for i in np.flatnonzero(selected)]


def _find_runs(mask: np.ndarray) -> list[list[int]]:
    return [
        list(run) for flag, run in groupby(range(len(mask)), mask.__getitem__) if flag
    ]


def _select_by_article_tag(
    page: Block, repeat_rates: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Select the ``<article>`` elements that have a title. Fall back to all of them, plus any title
    directly before one, unless they contain so little of the unique text that they are teasers.
    """
    in_article = eligible & (page.article > 0)
    titles = eligible & (page.heading == 1)
    if (in_article & titles).any():
        return in_article & np.isin(page.article, page.article[in_article & titles])
    unique = eligible & ~page.mostly_links & (repeat_rates < _REPUBLISHED_THRESHOLD)
    if 2 * page.text[in_article].sum() < page.text[unique & ~in_article].sum():
        return np.zeros_like(in_article)
    return in_article | (titles & unique & np.append(in_article[1:], False))


def _select_unique_runs(
    page: Block, repeat_rates: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Select the page-specific title and the runs of unique text that overlap the article body.

    A block other than a body paragraph counts as unique if its repeat rate is at most twice their
    median, which is usually zero. The article starts at the title, or else at the first heading or
    paragraph, and extends to the end of the title and body containers.
    """
    prose = ~page.mostly_links & (page.heading == 0)
    rare = eligible & (repeat_rates < _REPUBLISHED_THRESHOLD)
    if not (rare & prose).any():
        rare = eligible & (repeat_rates < _IN_BODY_REPEAT_THRESHOLD)
    title_idx = np.flatnonzero(rare & (page.heading == 1))[:1]
    selected = np.zeros_like(eligible)
    selected[title_idx] = True
    runs = [
        [i for i in run if prose[i]] for run in _find_runs(rare) if prose[run].any()
    ]
    if not runs:
        return selected

    paragraphs = eligible & (page.path == _find_body_path(page, runs, title_idx))
    paragraphs &= repeat_rates < _IN_BODY_REPEAT_THRESHOLD
    unique = (
        rare
        & ~page.mostly_links
        & (repeat_rates <= 2 * np.median(repeat_rates[paragraphs & rare]))
    )
    start_mask = paragraphs | (
        selected if len(title_idx) else unique & (page.heading > 0)
    )
    indices = np.arange(len(selected))
    in_article = (indices >= start_mask.argmax()) & (
        indices <= page.reach[paragraphs | selected].max()
    )
    in_body = indices <= np.maximum.accumulate(np.where(paragraphs, page.reach, -1))
    for run in _find_runs((unique | paragraphs) & in_article):
        selected[run] |= in_body[run].any()
    return selected


def _find_body_path(page: Block, runs: list[list[int]], title_idx: np.ndarray) -> int:
    """Find the container with the most unique prose in the first run after the title, preferring
    blocks inside the title's container. If there is no such run, search the whole page.
    """
    after_title = [run for run in runs if (run[-1] > title_idx).any()][:1]
    in_title_container = [
        i for run in after_title for i in run if i <= page.reach[title_idx[0]]
    ]
    length_by_path = Counter()
    for i in in_title_container or chain.from_iterable(after_title or runs):
        length_by_path[page.path[i]] += page.text[i]
    return max(length_by_path, key=length_by_path.get)
