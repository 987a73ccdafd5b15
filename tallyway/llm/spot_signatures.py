"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common anchor word plus the chain of content words that follows it. Anchors are
frequent in prose and rare in menus and tables, so the signature set captures a page's main content.
Sets are compared by Jaccard similarity, with length filtering to prune candidates.

Implemented entirely with the DataFrame API; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyway.llm.frames import materialise_result, workspace
from tallyway.llm.linking import Linker, assign_representatives
from tallyway.llm.rarity_index import build_prefix_postings
from tallyway.operators.joins import salted_join, look_up

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHOR_WORDS = frozenset("""
    a an the is are was be
    der die das ein eine ist
    le la les un une est
    el los las una
    """.split())

# Other function words in these languages, skipped as stopwords when building a chain.
FUNCTION_WORDS = frozenset("""
    and as at by for from in it of on or that this to with
    auf dem den des für mit nicht sich und von zu
    au dans de du en et pour que qui sur
    con del lo no para por se y
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """The anchor words, stopwords and chain length used to extract spot signatures.

    An anchor-free span of at least `long_stretch` words generates its own chains.
    """

    anchors: frozenset[str] = ANCHOR_WORDS
    function_words: frozenset[str] = FUNCTION_WORDS
    chain_length: int = 3
    long_stretch: int = 32


def signatures(
    text: Column, rule: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the sorted set of 64-bit spot signatures for the full text.

    Words are lower-cased runs of letters, marks and digits. Chains near the end are truncated.
    In an anchor-free span that is long or covers at least half of the text, every word starts a
    chain within the span, so that an isolated anchor does not cause the surrounding words to be
    ignored. Null text or text with no words yields the empty set.
    """
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return sort_array(
        array_distinct(
            _evaluate_once(words, lambda tokens: _build_chains(tokens, rule))
        )
    )


def fingerprint(signature_set: Column) -> Column:
    """Hash a signature set to a SHA-256 hex string that identifies the set."""
    return sha2(signature_set.cast("string"), 256)


def length_partition(size: Column, threshold_pct: int) -> Column:
    """Map a set size to a partition. Sets meeting `threshold_pct` are at most one partition apart."""
    return floor(log(greatest(size, lit(1))) / log(lit(100.5 / threshold_pct))).cast(
        "int"
    )


def jaccard_similarity(left: Column, right: Column, threshold_pct: int = 0) -> Column:
    """Return the Jaccard similarity of two sets, or 1 if both are empty.

    Short-circuits to 0 if the set sizes alone rule out reaching `threshold_pct`.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    jaccard = _evaluate_once(
        F.size(array_intersect(left, right)), lambda n: n / (min_size + max_size - n)
    )
    fails_length_filter = (
        min_size.cast("long") * 100 < max_size.cast("long") * threshold_pct
    )
    return when(max_size == 0, 1.0).when(fails_length_filter, 0.0).otherwise(jaccard)


def add_signatures(
    docs: DataFrame, rule: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add `signatures` and `fingerprint` columns computed from `text`, replacing existing ones.

    Every row is processed, including duplicates, and identical texts get identical values.
    """
    docs_with_signatures = docs.withColumn(
        "signatures", signatures(col("text").cast("string"), rule)
    )
    return docs_with_signatures.withColumn(
        "fingerprint", fingerprint(col("signatures"))
    )


def match_signatures(
    docs_with_signatures: DataFrame, threshold_pct: int = 75
) -> DataFrame:
    """Return each `doc_id` with the smallest id in its connected component as `match_id`.

    Two documents are linked if the Jaccard similarity of their `signatures` is at least
    `threshold_pct` percent. The index is partitioned by set size and uses prefix filtering: each
    set is indexed under just enough of its rarest signatures that no link is missed. The input is
    scanned several times.

    Empty sets match nothing and rows with a null id are dropped. Rows that share an id are treated
    as one document, which can be linked through any of their sets.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("the likeness must be 1 to 100 percent")
    sets = docs_with_signatures.selectExpr(
        "bigint(doc_id) AS doc_id", "signatures AS members"
    ).dropna()
    digests = sets.select(
        "doc_id",
        F.size("members").alias("size"),
        fingerprint(col("members")).alias("digest"),
    )
    with workspace(docs_with_signatures.sparkSession) as scratch:
        docs = scratch.keep(assign_representatives(scratch.keep(digests)))
        representative_ids = docs.selectExpr("representative AS doc_id").distinct()
        sets = scratch.keep(look_up(sets, representative_ids, ["doc_id"]))
        postings = build_prefix_postings(scratch, sets, threshold_pct)
        postings = scratch.keep(_partition_postings_by_length(postings, threshold_pct))
        indexed_sets = scratch.keep(
            look_up(sets, postings.select("doc_id").distinct(), ["doc_id"])
        )
        linker = Linker(
            scratch,
            lambda pairs: _filter_similar_pairs(pairs, indexed_sets, threshold_pct),
        )
        linker.try_all(linker.try_hubs(postings))
        components_by_doc = linker.with_components(docs).groupBy("doc_id")
        return materialise_result(
            components_by_doc.agg(F.min("component_id").alias("match_id"))
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is used inside a lambda."""
    return transform(array(value), func)[0]


def _build_chains(words: Column, rule: SpotSignatureConfig) -> Column:
    anchors = sorted(rule.anchors)
    stopwords = sorted(rule.anchors | rule.function_words)
    stopword_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(stopwords), pos))
    )

    def get_chain(tokens: Column, start: Column) -> list[Column]:
        # Avoid `slice`: inside a lambda it copies the whole array, which is quadratic in text length.
        return [get(tokens, start + offset) for offset in range(rule.chain_length)]

    def hash_anchor_chains(content_words: Column) -> Column:
        # A stopword's position minus its index among the stopwords is the number of content words
        # before it.
        def hash_chain(pos: Column, stopword_index: Column) -> Column:
            chain = get_chain(content_words, pos - stopword_index)
            return when(words[pos].isin(anchors), xxhash64(words[pos], *chain))

        return array_compact(transform(stopword_positions, hash_chain))

    def hash_span_chains(span: Column) -> Column:
        return transform(span, lambda _, pos: xxhash64(*get_chain(span, pos)))

    def hash_anchor_free_spans(span_ends: Column) -> Column:
        def hash_span_if_long(end: Column, span_index: Column) -> Column:
            start = coalesce(get(span_ends, span_index - 1) + 1, lit(0))
            is_long = (end - start >= rule.long_stretch) | (
                2 * (end - start) >= F.size(words)
            )
            span = transform(sequence(start, end - 1), lambda pos: words[pos])
            return when(is_long & (end > start), _evaluate_once(span, hash_span_chains))

        return flatten(array_compact(transform(span_ends, hash_span_if_long)))

    anchor_signatures = _evaluate_once(
        F.filter(words, lambda word: ~word.isin(stopwords)), hash_anchor_chains
    )
    anchor_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(anchors), pos))
    )
    return concat(
        anchor_signatures,
        _evaluate_once(
            concat(anchor_positions, array(F.size(words))), hash_anchor_free_spans
        ),
    )


def _partition_postings_by_length(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Partition postings by set size. A set probes its own partition and is also indexed one below."""
    exploded_postings = postings.withColumn("below", explode(lit([0, 1])))
    partition = length_partition(col("size"), threshold_pct) - col("below")
    return (
        exploded_postings.filter(
            partition <= length_partition(col("reach"), threshold_pct)
        )
        .withColumn("key", xxhash64(partition, "key"))
        .withColumn("probes", expr("probes AND below = 0"))
        .drop("below")
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the pairs that meet the threshold. Joins are salted because hubs occur in many pairs."""
    left, right = (
        salted_join(pairs, sets.toDF(f"{side}_id", side), [f"{side}_id"], pairs.columns)
        for side in ("left", "right")
    )
    pairs_with_sets = left.join(right, pairs.columns)
    is_similar = (
        jaccard_similarity(col("left"), col("right"), threshold_pct)
        >= threshold_pct / 100
    )
    return pairs_with_sets.filter(is_similar).select(*pairs.columns)
