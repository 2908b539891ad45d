"""Extract the main text of web pages by removing template text shared across a host's pages.

Each page is parsed into a token stream: its words, with a separator between blocks. A host's streams are
concatenated and indexed with a suffix array. Adjacent suffixes with a long common prefix identify a
repeated n-gram (a `run`), and n-grams on enough distinct pages make up the host's template. Blocks covered
by the template are removed and the rest are kept.

Large hosts are partitioned into shards of bounded size, with one suffix array each. An n-gram on a given
fraction of a host's pages reaches that fraction in at least one shard (Savasere et al., 1995). Shards therefore
only generate candidates, which are then counted across all of the host's pages. The text is shuffled once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    trim,
)

from tillbook.llm import columns, html_blocks, ragged
from tillbook.llm.frames import checkpoint_to_storage
from tillbook.llm.ragged import Ragged
from tillbook.operators.joins import lookup_join

PAGES_PER_SHARD = 200
SHARD_BYTES = 16 << 20

# Treated as whitespace inside a block, so no block contains it, but as a token in the stream.
_BLOCK_SEPARATOR = "\x1f"
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_SHARD_KEY = ("host", "shard")


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for template detection.

    An n-gram of `run_tokens` tokens is template text if it occurs on at least `share` of a host's pages, and
    on at least two. A block is removed if such n-grams cover `covered_share` of its words. Because articles
    are reprinted and quoted, text inside an `<article>` uses `article_share` and `article_pages` instead.
    """

    run_tokens: int = 5
    share: float = 0.3
    covered_share: float = 0.7
    article_share: float = 0.9
    article_pages: int = 5


def extract_main_text(pages: DataFrame, rule: TemplateRule | None = None) -> DataFrame:
    """Extract the main text from each row of `pages` (`page_id`, `url`, `html`).

    Returns one row per input row, with `page_id`, `url`, `text` and `n_template_blocks`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. A null or empty `html` gives an empty text. A page without a host in its `url` is filtered
    by its markup alone. A page that would lose all its text, or most of its `<article>`, is treated as a
    duplicate page rather than template and keeps its text, as do duplicate rows. Ids may be null, and
    other columns are ignored.
    """
    rule = rule or TemplateRule()
    streams = _build_token_streams(pages)

    def group_by_shard() -> GroupedData:
        return streams.toDF(*streams.columns).groupBy(*_SHARD_KEY)

    def replicate_to_shards(ngrams: DataFrame) -> GroupedData:
        return ngrams.withColumn(
            "shard", explode(columns.index_range(col("n_shards")))
        ).groupBy(*_SHARD_KEY)

    candidates = group_by_shard().applyInArrow(
        lambda shard: _find_template_candidates(shard, rule),
        "host string, n_shards int, run long",
    )
    counts = (
        group_by_shard()
        .cogroup(replicate_to_shards(candidates.distinct()))
        .applyInArrow(
            lambda shard, ngrams: _count_pages(shard, ngrams, rule),
            "host string, n_shards int, run long, n_holding long, n_pages long",
        )
    )
    doc_freq = F.sum("n_holding")
    n_pages = F.sum("n_pages")
    template = (
        counts.groupBy("host", "n_shards", "run")
        .agg(
            (doc_freq >= rule.share * n_pages).alias("is_template"),
            (
                doc_freq
                >= greatest(rule.article_share * n_pages, lit(rule.article_pages))
            ).alias("in_articles"),
        )
        .where("is_template")
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (
        group_by_shard()
        .cogroup(replicate_to_shards(template))
        .applyInArrow(
            lambda shard, ngrams: _remove_template(shard, ngrams, rule),
            f"page_id {id_type}, url string, text string, n_template_blocks long",
        )
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `tokens`, sorted on the first `depth` tokens, and the rank of each suffix.

    Suffixes share a rank if their first `depth` tokens match. A deeper sort is unnecessary, as every
    longer repeat is a chain of such prefixes. Uses prefix doubling (Manber and Myers).
    """
    keys, prefix_len = tokens, 1
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(tokens), dtype=np.int64)
        ranks[order] = np.cumsum(ragged.flag_run_starts(keys[order]))
        if prefix_len >= depth:
            return order, ranks
        step = min(prefix_len, depth - prefix_len)
        keys, prefix_len = ranks << 32, prefix_len + step
        keys[:-step] |= ranks[step:]


def _build_token_streams(pages: DataFrame) -> DataFrame:
    @arrow_udf("stream string, is_article boolean")
    def tokenize_udf(markup: pa.Array) -> pa.Array:
        return ragged.map_sliced(_tokenize, markup)

    host = regexp_extract(lower(trim(columns.null_to_empty("url"))), _HOST_PATTERN, 1)
    html = make_valid_utf8(columns.null_to_empty("html"))
    pages_with_host = pages.select(
        "page_id", "url", html.alias("html"), host.alias("host")
    )
    load_expr = f"greatest(count(*) / {PAGES_PER_SHARD}, sum(octet_length(html)) / {SHARD_BYTES})"
    n_shards = expr(f"int(ceil({load_expr})) AS n_shards")
    large_hosts = checkpoint_to_storage(
        pages_with_host.groupBy("host").agg(n_shards).where("n_shards > 1")
    )
    return (
        lookup_join(pages_with_host, large_hosts, ["host"], "left", spread_by="page_id")
        .withColumn("n_shards", coalesce("n_shards", lit(1)))
        .withColumns(
            {
                "shard": pmod(F.hash("page_id", "url", "html"), "n_shards"),
                "page": tokenize_udf("html"),
            }
        )
        .select(*_SHARD_KEY, "n_shards", "page_id", "url", "page.*")
    )


def _tokenize(markup: pa.Array) -> pa.Array:
    pages = map(html_blocks.page_blocks, markup.to_pylist())
    return pa.array(
        [
            {
                "stream": f" {_BLOCK_SEPARATOR} ".join(["", *blocks, ""]),
                "is_article": rank == html_blocks.ARTICLE,
            }
            for blocks, rank in pages
        ]
    )


def _hash_tokens(shard: pa.Table) -> Ragged:
    return ragged.hash_words(shard["stream"].combine_chunks())


def _find_template_candidates(shard: pa.Table, rule: TemplateRule) -> pa.Table:
    """Return the hash of each n-gram that meets the template threshold within this shard."""
    shard = shard if shard["host"][0].as_py() else shard.slice(0, 0)
    tokens = _hash_tokens(shard)
    order, ranks = build_suffix_array(tokens.values, rule.run_tokens)
    min_pages = max(2, rule.share * shard.num_rows)
    suffixes = order[(np.bincount(ranks) >= min_pages)[ranks[order]]]
    page_indices = tokens.owners[suffixes]
    within_page = suffixes + rule.run_tokens <= tokens.offsets[page_indices + 1]
    suffixes = suffixes[within_page]
    page_indices = page_indices[within_page]
    doc_freq = np.bincount(np.unique(ranks[suffixes] << 32 | page_indices) >> 32)
    starts = suffixes[
        ragged.flag_run_starts(ranks[suffixes])
        & (doc_freq[ranks[suffixes]] >= min_pages)
    ]

    lengths = np.full(len(starts), rule.run_tokens)
    ngrams = Ragged(
        tokens.values[ragged.concat_ranges(starts, lengths)],
        ragged.lengths_to_offsets(lengths),
    )
    hashes = ragged.hash_ngrams(ngrams, rule.run_tokens).values.view(np.int64)
    return (
        shard.select(["host", "n_shards"])
        .take(np.zeros_like(starts))
        .append_column("run", pa.array(hashes))
    )


def _count_pages(shard: pa.Table, candidates: pa.Table, rule: TemplateRule) -> pa.Table:
    """Count the shard's pages that contain each candidate n-gram, along with its total number of pages."""
    doc_freq = np.zeros(candidates.num_rows, dtype=np.int64)
    if candidates.num_rows:
        ngrams = ragged.hash_ngrams(_hash_tokens(shard), rule.run_tokens)
        positions = _lookup_hash_positions(ngrams.values, candidates)
        np.add.at(
            doc_freq,
            np.unique((positions << 32 | ngrams.owners)[positions >= 0]) >> 32,
            1,
        )
    counts = candidates.select(["host", "n_shards", "run"]).append_column(
        "n_holding", pa.array(doc_freq)
    )
    return counts.append_column(
        "n_pages", pa.array(np.full_like(doc_freq, shard.num_rows))
    )


def _remove_template(
    shard: pa.Table, template: pa.Table, rule: TemplateRule
) -> pa.Table:
    pages = [
        stream.split(f" {_BLOCK_SEPARATOR} ")[1:-1]
        for stream in shard["stream"].to_pylist()
    ]
    cleaned_pages = pages
    if template.num_rows and shard.num_rows:
        drop_flags = iter(_flag_template_blocks(shard, template, rule).tolist())
        cleaned_pages = [
            [block for block in blocks if not next(drop_flags)] for blocks in pages
        ]
    texts = pa.array(["\n".join(blocks) for blocks in cleaned_pages], pa.string())
    n_removed = pa.array(
        [len(before) - len(after) for before, after in zip(pages, cleaned_pages)],
        pa.int64(),
    )
    return (
        shard.select(["page_id", "url"])
        .append_column("text", texts)
        .append_column("n_template_blocks", n_removed)
    )


def _flag_template_blocks(
    shard: pa.Table, template: pa.Table, rule: TemplateRule
) -> np.ndarray:
    """Return a boolean mask over the shard's blocks, in order, marking those to remove."""
    tokens = _hash_tokens(shard)
    is_article = shard["is_article"].to_numpy()
    ngrams = ragged.hash_ngrams(tokens, rule.run_tokens)
    positions = _lookup_hash_positions(ngrams.values, template)
    is_match = (positions >= 0) & (
        template["in_articles"].to_numpy()[positions] | ~is_article[ngrams.owners]
    )
    is_covered = np.zeros(len(tokens.values), dtype=bool)
    is_covered[
        tokens.window_starts(rule.run_tokens).values[is_match][:, None]
        + np.arange(rule.run_tokens)
    ] = True

    is_word = tokens.values != ragged.hash_words(pa.array([_BLOCK_SEPARATOR])).values[0]
    starts = np.flatnonzero(is_word & ragged.flag_run_starts(is_word))
    n_words, n_covered = (
        np.add.reduceat(flags, starts, dtype=np.int64)
        for flags in (is_word, is_word & is_covered)
    )
    is_template = n_covered >= rule.covered_share * n_words
    page_indices = tokens.owners[starts]
    total_words, template_words = (
        np.bincount(page_indices, counts, shard.num_rows)
        for counts in (n_words, n_words * is_template)
    )
    is_duplicate = np.where(
        is_article, 2 * template_words > total_words, template_words == total_words
    )
    return is_template & ~is_duplicate[page_indices]


def _lookup_hash_positions(hashes: np.ndarray, ngrams: pa.Table) -> np.ndarray:
    """Return the row index of each hash in `ngrams`, or -1 if it is not found."""
    positions = pc.index_in(
        hashes.view(np.int64), value_set=ngrams["run"].combine_chunks()
    )
    return positions.fill_null(-1).to_numpy().astype(np.int64)
