"""How differently the sources of each language use words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored

# Everything in ASCII but letters separates terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Text split at a time, and distinct counts held before a task sends them on.
SLICE_BYTES, HELD_ROWS = 4_000_000, 500_000
# Shares of all terms and sources that are compared together.
SHARD_CELLS = 500_000
# Shares are whole numbers of billionths.
UNIT = 1_000_000_000


def _slices(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Consecutive rows with about ``SLICE_BYTES`` of text."""
    size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        reach = SLICE_BYTES + (int(size[first - 1]) if first else 0)
        last = max(first + 1, int(np.searchsorted(size, reach, side="right")))
        yield pa.Table.from_batches([batch.slice(first, last - first)])
        first = last


def _term_counts(part: pa.Table) -> pa.Table:
    """Occurrences of each term by language and source, and the documents that have it."""
    text = part["text"].combine_chunks().cast(pa.large_string())
    words = pc.split_pattern_regex(pc.ascii_lower(text), SEPARATORS)
    row, term = pc.list_parent_indices(words), pc.list_flatten(words)
    filled = pc.not_equal(term, "")
    term = pc.filter(term, filled).dictionary_encode()
    seen = pa.table({"row": pc.filter(row, filled), "term": term.indices})
    by_row = seen.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    found = pa.table(
        {
            "lang": part["lang"].take(by_row["row"]),
            "source": part["source"].take(by_row["row"]),
            "term": by_row["term"],
            "n": by_row["count_all"],
            "docs": pa.array(np.ones(len(by_row), dtype=np.int64)),
        }
    )
    found = _merged([found])
    return found.set_column(2, "term", term.dictionary.cast(pa.string()).take(found["term"]))


def _merged(parts: list[pa.Table]) -> pa.Table:
    """Partial counts with each group once."""
    keys = ["lang", "source", "term"]
    merged = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    rows = 0
    for batch in batches:
        for part in _slices(batch):
            held.append(_term_counts(part))
            rows += len(held[-1])
            if rows > HELD_ROWS:
                held = [_merged(held)]
                rows = len(held[0])
                if rows > HELD_ROWS // 2:
                    yield from held[0].to_batches()
                    held, rows = [], 0
    if held:
        yield from _merged(held).to_batches()


def _share(count: str, total: str, terms: str) -> str:
    """SQL for a smoothed share in billionths, exact for counts of any size."""
    return f"1 + (CAST({UNIT} AS DECIMAL(10,0)) * CAST({count} + 1 AS DECIMAL(20,0))) DIV CAST({total} + {terms} AS DECIMAL(20,0))"


def _pair_sums(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every two sources of one language over the terms of a shard."""
    out: list[tuple] = []
    if len(shares):
        names, base = sources["source"].to_pylist(), sources["unseen"].to_numpy()
        term = shares["term"].combine_chunks().dictionary_encode()
        table = np.tile(base[:, None], len(term.dictionary))
        table[pc.index_in(shares["source"], sources["source"].combine_chunks()).to_numpy(), term.indices.to_numpy()] = shares["share"].to_numpy()
        for name, own in zip(names, table, strict=True):
            gap = own - table
            sums = (gap * gap // table).sum(axis=1).tolist()
            out.extend((sources["lang"][0].as_py(), name, *other) for other in zip(names, sums, strict=True) if other[0] != name)
    columns = list(zip(*out, strict=True)) or [()] * 4
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "source", "item", "value"])


def audit_sources(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the word use of the sources within each language (text, lang, source).

    Terms are runs of letters, with A-Z lower-cased; a language keeps those that
    at least ``least_documents`` of its documents have. Every source, and the
    language as a whole, gives each kept term a smoothed share in billionths.
    The divergence of share p from share q is (p - q)² / q, rounded down.

    Returns lang, source, part, item, value and rank (from 1, largest value
    first, ties by item). Part ``pair`` has each other source of the language
    with the divergence from it over all kept terms; part ``term`` has the
    ``top_terms`` terms that the source uses most beyond the language's share.
    Null texts, languages and sources count as empty strings, and a source
    without any term takes part like the others; repeated rows count each time.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    partial = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term, so that both groupings need one shuffle of the partial counts.
    by_source = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(
        by_source.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("docs") >= least_documents)
        .drop("docs"),
        "kept-terms",
    )
    uses = terms.select("lang", "term", "lang_n", F.inline("uses"))
    languages = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("v"))
    groups = (
        rows.select("lang", "source")
        .distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0)
        .withColumn("shards", F.ceil(F.col("v") * F.count(F.lit(1)).over(Window.partitionBy("lang")) / SHARD_CELLS).cast("int"))
    )
    groups = stored(groups, "source-totals")

    shares = uses.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        F.expr(_share("n", "total", "v")).alias("share"),
        F.expr(_share("lang_n", "lang_total", "v")).alias("usual"),
        F.expr("pmod(xxhash64(term), shards)").alias("shard"),
    )
    telling = shares.where("share > usual").select(
        "lang",
        "source",
        F.lit("term").alias("part"),
        F.col("term").alias("item"),
        F.expr("(share - usual) * (share - usual) DIV usual").alias("value"),
    )

    # Each shard of a language's terms is compared as one matrix of terms and sources.
    unseen = groups.where("v > 0").select(
        "lang", "source", F.expr(_share("0", "total", "v")).alias("unseen"), F.expr("explode(sequence(0L, shards - 1L))").alias("shard")
    )
    sums = (
        shares.select("lang", "shard", "source", "term", "share")
        .groupBy("lang", "shard")
        .cogroup(unseen.groupBy("lang", "shard"))
        .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    )
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sources = groups.select("lang", "source")
    pairs = (
        sources.join(sources.withColumnRenamed("source", "item"), "lang")
        .where("source != item")
        .join(sums, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    )

    largest_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(largest_first)) for df in (pairs, telling)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
