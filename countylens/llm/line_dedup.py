"""Remove exact and near-duplicate lines across a corpus using MinHash LSH.

Lines whose signatures match in any band become candidate pairs, which are verified by exact Jaccard similarity.
Only the first line of each connected component is kept. Most lines share no band and are never compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.llm.documents import DOC_KEY, key_columns, row_as_struct
from countylens.llm.line_kernels import ArrowKernels, LshConfig, SqlKernels
from countylens.operators.components import connected_components
from countylens.operators.joins import Lookup, join_lookup
from countylens.workspace import checkpoint

_LINE_KEY = [*DOC_KEY, "number"]
_WHITESPACE = " \t\r\f\v"
_PARITY_WORDS, _COARSE_WORDS = 32, 4
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(_PARITY_WORDS)]
# Flip several bits per aggregated row to amortize the cost of updating every word of the bitmap.
_FLIPS_PER_ROW = 8


@dataclass(frozen=True)
class RepeatedLines:
    """Line deduplication result: the zero-based ``dropped`` line numbers for each of the ``docs`` with duplicates."""

    docs: DataFrame
    dropped: Lookup

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_lines``, ``n_dropped``, ``dropped`` line numbers and remaining ``text``."""
        return self._rewritten().selectExpr(
            "bigint(row.doc_id) AS doc_id",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
            "dropped",
            "text",
        )

    def documents(self) -> DataFrame:
        """Return the rows with all columns and deduplicated text, excluding those left blank by deduplication."""
        retained_docs = self._rewritten().filter(
            (F.size("dropped") == 0) | F.col("text").rlike(r"\S")
        )
        return retained_docs.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")

    def _rewritten(self) -> DataFrame:
        keyed_docs = self.docs.select(row_as_struct(self.docs), *key_columns())
        retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
        return (
            join_lookup(keyed_docs, self.dropped, DOC_KEY, "left")
            .selectExpr(
                "row",
                "coalesce(dropped, array()) AS dropped",
                r"split(row.text, '\n') AS lines",
            )
            .selectExpr(
                "*",
                rf"IF(size(dropped) = 0, row.text, array_join({retained_lines_sql}, '\n')) AS text",
            )
        )


def find_repeated_lines(
    docs: DataFrame, config: LshConfig = LshConfig(), native: bool = True
) -> RepeatedLines:
    """Find every line in the same duplicate cluster as an earlier line, ordered by ``doc_id`` and line number.

    Text is split on line feeds, and each line is identified by a 64-bit hash. Case and surrounding whitespace are
    ignored. A line shorter than the shingle size forms a single shingle. Blank lines are always kept, so null and
    empty texts are unchanged. Rows with the same ID and text are treated as one document and get the same result.
    Other rows that share an ID are ordered by text hash, and null IDs sort last. Other columns are ignored.

    If ``native`` is true, everything runs in Spark SQL. Otherwise, signatures and similarities are computed in
    NumPy, which uses less CPU time.
    """
    kernels = (SqlKernels if native else ArrowKernels)(config)
    lines = (
        docs.select(*key_columns(), "text")
        .select(*DOC_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .withColumn("line", _trim_line(F.col("line")))
        .filter("line != ''")
        .withColumn("node", F.xxhash64("line"))
    )
    occurrences = checkpoint(lines.select("node", *_LINE_KEY))
    exact_duplicates = _find_first_occurrences(occurrences)
    distinct_lines = _with_first_occurrence(lines, exact_duplicates, "left").filter(
        "copies IS NULL OR is_first"
    )
    band_keys = checkpoint(
        kernels.band_keys(
            distinct_lines.selectExpr("node", "line", "coalesce(copies, 1) AS copies")
        )
    )
    components = _cluster_similar_lines(
        lines,
        band_keys.selectExpr("node", "copies", "explode(buckets) AS bucket"),
        kernels,
    )

    duplicate_nodes = components.unionByName(
        exact_duplicates.rows.select("node"), allowMissingColumns=True
    )
    duplicate_nodes = duplicate_nodes.groupBy("node").agg(
        F.max("component").alias("component")
    )
    occurrences = join_lookup(occurrences, duplicate_nodes, ["node"]).selectExpr(
        "coalesce(component, node) AS node", *_LINE_KEY
    )
    occurrences = checkpoint(occurrences)
    duplicate_lines = _with_first_occurrence(
        occurrences, _find_first_occurrences(occurrences), "inner"
    ).filter("NOT is_first")
    dropped = duplicate_lines.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set("number")).alias("dropped")
    )
    return RepeatedLines(docs, Lookup.of(dropped))


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` scans every character, so it only runs on lines that may need it."""
    may_need_trim = reduce(
        or_, map(line.endswith, _WHITESPACE), F.ascii(line) <= ord(max(_WHITESPACE))
    )
    return F.when(may_need_trim, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)


def _find_first_occurrences(occurrences: DataFrame) -> Lookup:
    """Return the occurrence count (``copies``) and first occurrence of each ``node`` that appears more than once."""
    return Lookup.of(
        occurrences.groupBy("node")
        .agg(F.min(F.struct(_LINE_KEY)).alias("head"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr(
            "node", "copies", *(f"head.{name} AS first_{name}" for name in _LINE_KEY)
        )
    )


def _with_first_occurrence(
    lines: DataFrame, first_occurrences: Lookup, how: str
) -> DataFrame:
    """Join ``lines`` to ``first_occurrences`` on ``node``, adding the ``copies`` count and an ``is_first`` flag."""
    is_first = " AND ".join(f"{name} = first_{name}" for name in _LINE_KEY)
    return join_lookup(lines, first_occurrences, ["node"], how).selectExpr(
        "*", f"{is_first} AS is_first"
    )


def _cluster_similar_lines(
    lines: DataFrame, node_buckets: DataFrame, kernels: SqlKernels | ArrowKernels
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate.

    Each line is first compared with its bucket's pivot: the most frequent line, which the others most likely
    derive from. This resolves a near-duplicate cluster of any size in linear time. Unmatched lines, which are still
    outside their pivot's component, are then compared with the bucket's other components. The resulting components
    are the same as those from comparing all pairs in each bucket.
    """
    pivot = F.expr(
        "max_by(node, shiftleft(bigint(log2(copies)), 56) + shiftrightunsigned(node, 8)) AS pivot"
    )
    candidate_buckets = (
        node_buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates = checkpoint(
        join_lookup(node_buckets, candidate_buckets, ["bucket"], "left_semi").distinct()
    )
    pivots = candidates.groupBy("bucket").agg(pivot, F.count("*").alias("size"))
    members = checkpoint(
        join_lookup(candidates, pivots, ["bucket"]).filter("node != pivot")
    )
    text_lookup = Lookup.of(
        _filter_by_nodes(lines, candidates).select("node", "line").distinct()
    )

    pivot_pairs = members.selectExpr("pivot AS a", "node AS b")
    pivot_components = Lookup.of(
        connected_components(_verify_pairs(pivot_pairs, text_lookup, kernels))
    )
    unresolved = _find_unresolved_members(members, pivot_components)
    text_lookup = Lookup.of(_filter_by_nodes(text_lookup.rows, unresolved))
    additional_edges = _verify_pairs(
        _generate_unresolved_pairs(unresolved, text_lookup, kernels.banding),
        text_lookup,
        kernels,
    )
    return connected_components(additional_edges.union(pivot_components.rows))


def _filter_by_nodes(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    return join_lookup(lines, nodes.select("node").distinct(), ["node"], "left_semi")


def _find_unresolved_members(members: DataFrame, pivot_components: Lookup) -> DataFrame:
    """Return the non-pivot lines, with their ``component``, from buckets that still have unmatched lines.

    ``stray`` flags lines outside their pivot's component, and ``strays`` counts those lines per bucket.
    """
    lines = members.filter("size > 2").selectExpr(
        "bucket", "size", "node AS line", "pivot AS node"
    )
    lines = join_lookup(lines, pivot_components, ["node"], "left")
    lines = lines.selectExpr(
        "bucket", "size", "coalesce(component, node) AS home", "line AS node"
    )
    lines = join_lookup(lines, pivot_components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    lines = checkpoint(
        lines.selectExpr(
            "bucket", "size", "node", "component", "component != home AS stray"
        )
    )
    unmatched_counts = (
        lines.filter("stray").groupBy("bucket").agg(F.count("*").alias("strays"))
    )
    return join_lookup(lines, unmatched_counts, ["bucket"])


def _generate_unresolved_pairs(
    unresolved: DataFrame, text_lookup: Lookup, config: LshConfig
) -> DataFrame:
    """Pair each unmatched line with lines from other components in its bucket, pruning pairs that cannot match.

    Pruning uses the bitmap filter of Sandes, Teodoro and Melo (2020). Each distinct shingle flips one bit in its
    line's bitmap, so the Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    The bound also holds for a coarse bitmap XOR-folded into a few words, which is checked first.
    """
    bitmap_words = [f"bitmap[{word}]" for word in range(_PARITY_WORDS)]
    coarse_words = {
        f"coarse_{word}": F.expr(" ^ ".join(_BITMAP_COLUMNS[word::_COARSE_WORDS]))
        for word in range(_COARSE_WORDS)
    }
    lines = join_lookup(
        unresolved, _build_parity_bitmaps(text_lookup.rows, config), ["node"]
    ).withColumns(coarse_words)
    # A join reads every column in its condition for every pair. Pack the words into an array so they are read lazily.
    lines = lines.withColumn("bitmap", F.array(_BITMAP_COLUMNS)).drop(*_BITMAP_COLUMNS)

    assign_block = f"pmod(node, ceil({{}} / {config.tile}))".format
    explode_blocks = f"explode(sequence(0, ceil({{}} / {config.tile}) - 1))".format
    unmatched_lines = lines.filter("stray").selectExpr(
        "*", f"{assign_block('strays')} AS across", f"{explode_blocks('size')} AS down"
    )
    bucket_lines = lines.selectExpr(
        "*", f"{explode_blocks('strays')} AS across", f"{assign_block('size')} AS down"
    )
    hamming_distances = [
        " + ".join(f"bit_count(x.{name} ^ y.{name})" for name in names)
        for names in (coarse_words, bitmap_words)
    ]
    max_distance = f"ceil({(1 - config.threshold) / (1 + config.threshold)}D * (x.shingles + y.shingles))"
    bitmap_filter = " AND ".join(
        f"{distance} <= {max_distance}" for distance in hamming_distances
    )
    return (
        unmatched_lines.alias("x")
        .join(bucket_lines.alias("y").hint("merge"), ["bucket", "across", "down"])
        .filter(
            f"x.component != y.component AND (x.node < y.node OR NOT y.stray) AND {bitmap_filter}"
        )
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
    )


def _build_parity_bitmaps(lines: DataFrame, config: LshConfig) -> DataFrame:
    """Compute the distinct shingle count (``shingles``) and parity bitmap words for each ``node``."""
    offsets = range(_FLIPS_PER_ROW)
    hash_at = "get(codes, place + {})".format
    word_indices = [
        f"pmod(shiftright({hash_at(offset)}, 6), {_PARITY_WORDS}) AS word_{offset}"
        for offset in offsets
    ]
    bit_masks = [
        f"shiftleft(1L, {hash_at(offset)} & 63) AS bit_{offset}" for offset in offsets
    ]
    xor_masks = " ^ ".join(
        f"IF(word_{offset} = {{0}}, bit_{offset}, 0L)" for offset in offsets
    ).format
    parity_aggs = [
        f"bit_xor({xor_masks(word)}) AS {name}"
        for word, name in enumerate(_BITMAP_COLUMNS)
    ]
    return (
        lines.select("node", F.array_distinct(config.shingles("line")).alias("codes"))
        .selectExpr(
            "*", f"explode(sequence(0, size(codes) - 1, {_FLIPS_PER_ROW})) AS place"
        )
        .selectExpr(
            "node", "bigint(size(codes)) AS shingles", *word_indices, *bit_masks
        )
        .groupBy("node")
        .agg(F.max("shingles").alias("shingles"), *map(F.expr, parity_aggs))
    )


def _verify_pairs(
    pairs: DataFrame, text_lookup: Lookup, kernels: SqlKernels | ArrowKernels
) -> DataFrame:
    """Return the distinct pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    # Pairs are small but expensive to verify, so fix the partition count to stop AQE from coalescing by size.
    pairs = pairs.repartition(
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b"
    ).distinct()
    for side in ("a", "b"):
        if not text_lookup.is_small:
            # A shuffle join first samples its input for hot keys, which would recompute the upstream lineage.
            pairs = checkpoint(pairs)
        pairs = join_lookup(
            pairs.withColumn("node", F.col(side)), text_lookup, ["node"]
        ).drop("node")
        pairs = pairs.withColumnRenamed("line", f"line_{side}")
    # Filter via explode: a predicate would be pushed down into the join and recompute the shingles on every use.
    explode_matches = (
        f"explode(IF(similarity >= {kernels.banding.threshold}D, array(b), NULL)) AS b"
    )
    return kernels.with_similarity(pairs).selectExpr("a", explode_matches)
