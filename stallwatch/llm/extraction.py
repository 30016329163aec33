"""Extract the main text of web pages by detecting content repeated across each host's pages.

Markup identifies some boilerplate, even when its text varies between pages, as in adverts and comments. The rest
of a site's template is detected by repetition: the token streams of a host's pages are concatenated, a suffix array
finds long token runs shared by many distinct pages, and the blocks covered by those runs are removed. Unique
content is kept, except for a comment thread following the article.

Large hosts are partitioned into groups to bound the size of each suffix array. Each group emits candidate runs that
may be frequent on the host, all groups count those candidates, and pages are filtered using the host-level totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stallwatch.llm.balancing import count_skew_splits, with_salted_hash, with_parts
from stallwatch.llm.html_blocks import PageBlocks, page_blocks
from stallwatch.llm.suffix_array import (
    max_covering_counts,
    count_pages_per_run,
    count_shared_pages,
)
from stallwatch.llm.urls import extract_host
from stallwatch.llm.words import (
    EncodedWords,
    lengths_to_offsets,
    map_arrow_batches,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    sanitise_text,
    hash_word_ngrams,
)

BLOCK_SEPARATOR = "\n\n"

# When sizing groups, every this many bytes of HTML count as one additional page.
_BYTES_PER_SLOT = 16_384

_PASSTHROUGH_COLUMNS = ["page_id", "url", "site", "draw"]

# In scripts that are written without spaces, each character is a token.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class TemplateThresholds(NamedTuple):
    """Thresholds for template runs, which must occur on `min_pages` pages and `page_share` of a host's non-empty pages.

    A run must also occur on more pages than the page's own text, defined as the least repeated `own_share` of its
    tokens. This prevents copies and versions of the same article from being removed as template.
    """

    min_pages: int
    page_share: float
    own_share: float


class ExtractionConfig(NamedTuple):
    """Settings for main text extraction.

    Runs of `min_run` tokens are compared across a host's pages, and a block is removed when template runs cover at
    least `coverage` of it. A task holds about `group_size` pages at a time, which does not affect the output.
    Articles may quote the same passage, so stricter thresholds apply inside an article declared by the markup.
    """

    min_run: int = 8
    coverage: float = 0.6
    group_size: int = 256
    in_article: TemplateThresholds = TemplateThresholds(
        min_pages=4, page_share=0.7, own_share=0.3
    )
    elsewhere: TemplateThresholds = TemplateThresholds(
        min_pages=2, page_share=0.3, own_share=0.1
    )

    @property
    def rare_share(self) -> float:
        """Half the minimum fraction of a host's pages that a template run must occur on."""
        return min(self.in_article.page_share, self.elsewhere.page_share) / 2


class _TokenStreams:
    """A group's blocks flattened into one `tokens` array, with block and page offsets.

    Each block is encoded as its words followed by a separator. The last separator of a page is unique to that page.
    """

    def __init__(self, group: pa.Table) -> None:
        blocks = pc.list_flatten(group["blocks"]).combine_chunks()
        page_offsets = lengths_to_offsets(_block_counts(group))
        words = split_words(
            pc.replace_substring_regex(blocks, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
        separators = np.full(len(blocks), len(words.distinct))
        non_empty_pages = np.flatnonzero(np.diff(page_offsets))
        separators[page_offsets[non_empty_pages + 1] - 1] += 1 + non_empty_pages
        self.tokens = np.insert(words.codes, words.bounds[1:], separators)
        self.block_bounds = words.bounds + np.arange(len(words.bounds))
        self.page_bounds = self.block_bounds[page_offsets]
        self.owners = offsets_to_segment_ids(self.page_bounds)
        self._distinct = words.distinct

    def hashed_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each run that ends before its page's last separator.

        Hashes are comparable across groups.
        """
        starts = np.flatnonzero(
            np.arange(len(self.tokens)) + length < self.page_bounds[self.owners + 1]
        )
        vocabulary = pa.concat_arrays(
            [self._distinct, pa.array([BLOCK_SEPARATOR], self._distinct.type)]
        )
        stream = EncodedWords(
            vocabulary,
            np.minimum(self.tokens, len(self._distinct)),
            np.array([0, len(self.tokens)]),
        )
        return starts, hash_word_ngrams(stream, length)[0].view(np.int64)[starts]


def _block_counts(group: pa.Table) -> np.ndarray:
    return pc.list_value_length(group["blocks"]).to_numpy()


def _get_host_array(host: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(host[name]).to_numpy()


def _look_up(
    streams: _TokenStreams, run_hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each matching run in the streams and its index in `run_hashes`."""
    starts, hashes = streams.hashed_runs(length)
    run_indices = pc.index_in(hashes, pa.array(run_hashes)).fill_null(-1).to_numpy()
    return starts[run_indices >= 0], run_indices[run_indices >= 0].astype(np.int64)


def _build_run_table(
    group: pa.Table,
    run_hashes: np.ndarray | tuple = (),
    page_counts: np.ndarray | tuple = (),
) -> pa.Table:
    sites = pa.repeat(group["site"][0], len(run_hashes))
    return pa.table(
        {
            "site": sites,
            "run": pa.array(run_hashes, pa.int64()),
            "pages": pa.array(page_counts, pa.int64()),
        }
    )


def _count_text_pages(group: pa.Table) -> pa.Table:
    """Return one row with the group's non-empty page count, or no rows if the host has only one group."""
    row = group.select(["site", "group"]).slice(0, 1)
    row = row.append_column(
        "pages", pa.array([np.count_nonzero(_block_counts(group))], pa.int64())
    )
    return row if group["parts"][0].as_py() > 1 else row.slice(0, 0)


def _find_frequent_runs(
    group: pa.Table, host: pa.Table, settings: ExtractionConfig
) -> pa.Table:
    """Return the runs that occur on more than `rare_share` of the group's pages, with their excess page counts."""
    run_table, host_pages = _build_run_table(group), 0
    if len(host) and (group_pages := np.count_nonzero(_block_counts(group))):
        streams = _TokenStreams(group)
        host_pages = host["host_pages"][0].as_py()
        page_counts, distinct = count_pages_per_run(
            streams.tokens, streams.owners, settings.min_run
        )
        excess_counts = np.zeros_like(page_counts)
        excess_counts[distinct] = page_counts[distinct] - int(
            settings.rare_share * group_pages
        )
        starts, hashes = streams.hashed_runs(settings.min_run)
        is_frequent = excess_counts[starts] > 0
        run_table = _build_run_table(
            group, hashes[is_frequent], excess_counts[starts[is_frequent]]
        )
    return run_table.append_column("host_pages", pa.repeat(host_pages, len(run_table)))


def _count_candidate_runs(
    group: pa.Table, host: pa.Table, settings: ExtractionConfig
) -> pa.Table:
    """Count the pages in the group that contain each of the host's candidate `runs`."""
    run_hashes = _get_host_array(host, "runs")
    if not len(run_hashes):
        return _build_run_table(group)
    streams = _TokenStreams(group)
    starts, run_indices = _look_up(streams, run_hashes, settings.min_run)
    matched_indices, page_counts = np.unique(
        np.unique(run_indices << 32 | streams.owners[starts]) >> 32, return_counts=True
    )
    return _build_run_table(group, run_hashes[matched_indices], page_counts)


def _count_host_shared_pages(
    streams: _TokenStreams, host: pa.Table, min_run: int
) -> np.ndarray:
    """Compute `count_shared_pages` over the whole host. Runs too rare to be template may count as unshared."""
    if not len(host):
        return count_shared_pages(streams.tokens, streams.owners, min_run)
    page_counts = np.ones(len(streams.tokens), np.int64)
    if len(run_hashes := _get_host_array(host, "runs")):
        starts, run_indices = _look_up(streams, run_hashes, min_run)
        page_counts[starts] = _get_host_array(host, "run_pages")[run_indices]
    return max_covering_counts(page_counts, min_run)


def _is_template(
    page_counts: np.ndarray,
    bounds: np.ndarray,
    host_pages: int,
    thresholds: TemplateThresholds,
    coverage: float,
) -> np.ndarray:
    """Return a mask of a page's blocks covered by template runs, given the number of pages sharing each token."""
    min_pages = max(thresholds.min_pages, math.ceil(thresholds.page_share * host_pages))
    if page_counts.max() < min_pages:
        return np.zeros(len(bounds) - 1, bool)
    n_versions = np.sort(page_counts)[int(thresholds.own_share * len(page_counts))]
    covered = page_counts >= max(min_pages, n_versions + 1)
    covered[bounds[1:] - 1] = False
    return segment_sums(covered, bounds) >= coverage * (np.diff(bounds) - 1)


def _is_comment(
    sizes: np.ndarray,
    container_ids: np.ndarray,
    closeness: np.ndarray,
    threaded: np.ndarray,
) -> np.ndarray:
    """Return a mask of a page's non-template blocks that are unlabelled comments. Ambiguous pages get no matches.

    The headline's container must hold an article body of at least three blocks, more than twice as long as any
    comment. Everything after that container must be laid out as a comment thread.
    """
    near_headline = closeness > 0
    no_comments = np.zeros(len(sizes), bool)
    if not near_headline.any() or threaded[near_headline].any():
        return no_comments
    after_article = np.arange(len(sizes)) > np.flatnonzero(near_headline)[-1]
    if not after_article.any() or not threaded[after_article].all():
        return no_comments
    body_sizes = sizes[
        near_headline
        & (container_ids == np.bincount(container_ids, sizes * near_headline).argmax())
    ]
    return (
        after_article
        if len(body_sizes) >= 3
        and body_sizes.sum()
        > 2 * np.bincount(container_ids, sizes * after_article).max()
        else no_comments
    )


def _extract_group_text(
    group: pa.Table, host: pa.Table, settings: ExtractionConfig
) -> pa.Table:
    """Extract the main text of each page in one group of a host."""
    columns = (
        pc.list_flatten(group[name]).combine_chunks() for name in PageBlocks._fields[1:]
    )
    blocks, *layout = (column.to_numpy(zero_copy_only=False) for column in columns)
    page_bounds = lengths_to_offsets(_block_counts(group))
    streams = _TokenStreams(group)
    shared_page_counts = _count_host_shared_pages(streams, host, settings.min_run)

    texts = [""] * len(group)
    declared = group["declared"].to_pylist()
    non_empty_pages = np.flatnonzero(np.diff(page_bounds))
    host_pages = host["host_pages"][0].as_py() if len(host) else len(non_empty_pages)
    for page in non_empty_pages:
        span = slice(page_bounds[page], page_bounds[page + 1])
        bounds = streams.block_bounds[span.start : span.stop + 1]
        thresholds = settings.in_article if declared[page] else settings.elsewhere
        page_counts = shared_page_counts[bounds[0] : bounds[-1]]
        is_content = ~_is_template(
            page_counts, bounds - bounds[0], host_pages, thresholds, settings.coverage
        )
        if not declared[page]:
            is_content[np.flatnonzero(is_content)] = ~_is_comment(
                np.diff(bounds)[is_content],
                *(column[span][is_content] for column in layout),
            )
        texts[page] = BLOCK_SEPARATOR.join(blocks[span][is_content])
    return group.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _parse_html_batch(batch: pa.RecordBatch) -> dict:
    parsed = map(page_blocks, batch["html"].to_numpy(zero_copy_only=False))
    return {name: batch[name] for name in _PASSTHROUGH_COLUMNS} | dict(
        zip(PageBlocks._fields, zip(*parsed))
    )


def _map_groups(
    groups: GroupedData,
    hosts: DataFrame,
    func: Callable[..., pa.Table],
    settings: ExtractionConfig,
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group and its row in `hosts`. Hosts with only one group have no such row."""
    return groups.cogroup(hosts.groupBy("group")).applyInArrow(
        lambda group, host: func(group, host, settings), schema
    )


def _count_host_runs(groups: GroupedData, settings: ExtractionConfig) -> DataFrame:
    """Return `host_pages`, candidate template `runs` and their exact `run_pages` for each group of a split host.

    A template run occurs on at least twice `rare_share` of the host's pages. For any partitioning, its per-group
    excess counts therefore sum to at least `rare_share` of the host's pages, so no template run is missed. Every
    candidate occurs on at least that many pages, so a host's candidate list is at most 1 / `rare_share` times as long
    as its average page.
    """
    page_counts = groups.applyInArrow(
        _count_text_pages, "site long, group long, pages long"
    )
    hosts = page_counts.select(
        "site",
        "group",
        F.sum("pages").over(Window.partitionBy("site")).alias("host_pages"),
    )
    run_schema = "site long, run long, pages long"
    total_pages = F.sum("pages").alias("pages")
    run_list = collect_list("run")

    excess_counts = _map_groups(
        groups, hosts, _find_frequent_runs, settings, f"{run_schema}, host_pages long"
    )
    excess_totals = excess_counts.groupBy("site", "host_pages", "run").agg(total_pages)
    frequent_runs = excess_totals.filter(
        col("pages") >= floor(col("host_pages") * settings.rare_share)
    )
    candidates = hosts.join(
        frequent_runs.groupBy("site").agg(run_list.alias("runs")), "site", "left"
    )

    run_counts = (
        _map_groups(groups, candidates, _count_candidate_runs, settings, run_schema)
        .groupBy("site", "run")
        .agg(total_pages)
    )
    counts_by_site = run_counts.groupBy("site").agg(
        collect_list(struct("run", "pages")).alias("counts")
    )
    site_runs = counts_by_site.select(
        "site", col("counts.run").alias("runs"), col("counts.pages").alias("run_pages")
    )
    return hosts.join(site_runs, "site", "left")


def extract_main_text(
    pages: DataFrame, settings: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for each page (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order by
    a blank line. Only visible text is shuffled, once. Large hosts are partitioned by page id into groups of bounded
    size. Each page belongs to one group, is processed in full, and is filtered using host-level counts, which are
    exact barring 64-bit hash collisions. Ids with too many rows for one group, including null, are salted so that
    their rows are distributed individually.

    Null or empty HTML yields empty text. Pages without a host are not compared with other pages and are filtered by
    markup alone. Duplicate rows and rows with a null id each produce an output row. Ties between article elements go
    to the first. Other columns are ignored, regardless of name. Empty input yields an empty result.
    """
    host = extract_host(col("url"))
    site = when(host != "", xxhash64(host)).otherwise(col("draw"))
    salted_pages = with_salted_hash(
        pages.select("page_id", "url", "html"), ["page_id"], settings.group_size
    )
    keyed_pages = salted_pages.withColumn("site", site)
    weight = 1 + coalesce(octet_length("html"), lit(0)) / _BYTES_PER_SLOT
    split_counts = count_skew_splits(keyed_pages, "site", weight, settings.group_size)

    layout_schema = "holders array<int>, closeness array<int>, threaded array<boolean>"
    blocks_schema = f"declared boolean, blocks array<string>, {layout_schema}"
    parsed = map_arrow_batches(
        keyed_pages.withColumn("html", sanitise_text("html")),
        "html",
        _parse_html_batch,
        _PASSTHROUGH_COLUMNS,
        blocks_schema,
    )
    output_schema = parsed.select("page_id", "url").schema.add("text", "string")
    grouped = with_parts(parsed, split_counts, "site", "draw").withColumn(
        "group", xxhash64("site", "part")
    )
    groups = grouped.groupBy("group")
    texts = _map_groups(
        groups,
        _count_host_runs(groups, settings),
        _extract_group_text,
        settings,
        output_schema,
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
