"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Each text is assigned to one bucket per shingle in its prefix, ordered rarest first. A candidate
pair is verified only if its prefixes also overlap under every other ordering (Rong et al., 2013).
None of the filters produce false negatives.

A large cluster of near-duplicates has far more edges than are needed to connect it. To find the
connected components, each text is first compared with a single pivot from its buckets. Only pairs
that remain in different components are then compared, in tiles of bounded size.
"""

from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import text_key, text_size
from tillroll.llm.shingles import BITMAP_WORDS, SimilarityConfig, signatures
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.workspace import IntermediateTable, materialise

# Run another pivot round only if at most this fraction of the outsiders remained after the last one.
# An outsider is a posting that does not belong to the largest component in its bucket.
_PIVOT_THRESHOLD = 0.9


class JaccardJoin:
    """Matches documents whose shingle sets meet a Jaccard similarity threshold.

    Identical texts map to a single vertex, regardless of how many rows contain them. A text that is
    null or has no words has an empty set and never matches. Texts are not truncated, and the
    threshold is inclusive. Each row is evaluated on its own text, so duplicate rows get identical
    results. Rows with a null ``doc_id`` are matched but do not supply a component id. Other columns
    are ignored. Shingles are compared by their 64-bit hashes.

    Args:
        shard_bytes: bytes of text that one task converts to shingle sets at a time.
        tile: target maximum number of texts from a bucket on each side of a task's comparisons.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        shard_bytes: int = 4 << 20,
        tile: int = 256,
    ):
        self._similarity, self._tile = similarity, tile
        doc_sizes = documents.select(
            "doc_id", text_key().alias("text_key"), text_size().alias("bytes")
        )
        members = IntermediateTable(doc_sizes, bytes=F.sum("bytes"))
        self._members = members.rows
        text_signatures = signatures(
            documents, similarity, members.measures["bytes"] or 0, shard_bytes
        )
        self._texts = materialise(
            text_signatures.withColumn("vertex", F.monotonically_increasing_id())
        )
        self._linkable = self._texts.filter(F.col("bitmap").isNotNull())

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the minimum ``doc_id`` in the row's connected component.
        """
        labels = self._labels()
        texts = materialise(
            self._named_texts()
            .join(labels, "vertex", "left")
            .withColumn("group", F.coalesce("group", "vertex"))
        )
        component_ids = texts.groupBy("group").agg(
            F.min("text_id").alias("component_id")
        )
        return self._per_document(
            join_lookup(texts, component_ids, ["group"]), "component_id"
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``text_id`` for each row.

        ``text_id`` is the minimum ``doc_id`` among rows with the same text.
        """
        return self._per_document(self._named_texts(), "text_id")

    def links(self) -> DataFrame:
        """Return all matches between distinct texts as ``left_id`` < ``right_id`` and ``jaccard``.

        The ids are the ``text_id`` values from `membership`. The output grows quadratically with
        the size of a near-duplicate cluster.
        """
        edges = self._verified(self._tile_pairs(self._unsettled(None).rows))
        for endpoint in "ab":
            text_ids = self._named_texts().select(
                F.col("vertex").alias(endpoint), "text_id"
            )
            edges = edges.join(
                text_ids.withColumnRenamed("text_id", f"id_{endpoint}"), endpoint
            )
        return edges.select(
            F.least("id_a", "id_b").alias("left_id"),
            F.greatest("id_a", "id_b").alias("right_id"),
            "jaccard",
        )

    def _labels(self) -> DataFrame:
        """Compute the component label (``group``) of each ``vertex`` that has an edge."""
        # Among near-duplicates, the original has the fewest unshared shingles.
        centrality_rank = F.struct(
            F.col("unshared") / F.col("size"), F.xxhash64("vertex")
        )
        postings = self._postings(None).withColumn("is_outsider", F.lit(True))
        labels = self._merged(None, self._pivot_pairs(postings, centrality_rank))
        prev_outsiders = inf
        for iteration in count():
            unresolved = self._unsettled(labels)
            metrics = unresolved.measures
            if not metrics["outsiders"]:
                return labels
            if (
                metrics["crowd"] <= self._tile
                or metrics["outsiders"] > _PIVOT_THRESHOLD * prev_outsiders
            ):
                return self._merged(labels, self._tile_pairs(unresolved.rows))
            random_rank = F.xxhash64("vertex", F.lit(iteration))
            labels = self._merged(
                labels, self._pivot_pairs(unresolved.rows, random_rank)
            )
            prev_outsiders = metrics["outsiders"]

    def _postings(self, labels: DataFrame | None) -> DataFrame:
        """Build an inverted index with one row per text and prefix shingle (``bucket``).

        ``left`` is the number of shingles remaining from that shingle onwards.
        """
        texts = self._linkable.select("vertex", "size", "unshared", "prefix")
        index = F.col("index")
        return (
            _with_group(texts, "vertex", labels)
            .select("*", F.posexplode("prefix").alias("index", "bucket"))
            .withColumn("left", F.col("size") - F.col("unshared") - index)
            .withColumn("previous", F.get("prefix", index - 1))
            .drop("prefix", "index")
        )

    def _unsettled(self, labels: DataFrame | None) -> IntermediateTable:
        """Return the postings of buckets that span multiple components.

        ``is_outsider`` flags postings outside the largest component in their bucket.
        """
        postings = self._postings(labels)
        member_count = F.col("members")
        bucket_stats = (
            postings.groupBy("bucket", "group")
            .agg(F.count("*").alias("members"))
            .groupBy("bucket")
            .agg(
                F.max(F.struct(member_count, "group"))["group"].alias("largest"),
                (F.sum(member_count) - F.max(member_count)).alias("outsiders"),
                F.sum(member_count).alias("members"),
            )
            .filter(F.col("outsiders") > 0)
        )
        flagged = join_lookup(postings, bucket_stats, ["bucket"], "inner").withColumn(
            "is_outsider", F.col("group") != F.col("largest")
        )
        return IntermediateTable(
            flagged, outsiders=F.count_if("is_outsider"), crowd=F.max("outsiders")
        )

    def _pivot_pairs(self, postings: DataFrame, rank: Column) -> DataFrame:
        """Pair each text with the best-ranked eligible pivot across its buckets.

        A bucket's pivot is its outsider with the minimum ``rank``.
        """
        text_struct = F.struct(rank.alias("rank"), "vertex", "group", "size", "left")
        pivots = (
            postings.filter("is_outsider")
            .groupBy("bucket")
            .agg(F.min(text_struct).alias("y"))
        )
        x, y = F.col("x"), F.col("y")
        members = postings.select("bucket", text_struct.dropFields("rank").alias("x"))
        return (
            join_lookup(members, pivots, ["bucket"], "inner")
            .filter(
                (x["group"] != y["group"])
                & self._suffices(F.least(x["left"], y["left"]))
            )
            .groupBy(x["vertex"].alias("a"))
            .agg(F.min(y)["vertex"].alias("b"))
        )

    def _tile_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Pair outsiders with texts in other components, pruning with cheap overlap bounds."""

        def build_join_side(
            df: DataFrame, alias: str, own_col: str, other_col: str
        ) -> DataFrame:
            num_blocks = {
                name: F.ceil(F.col(name) / self._tile) for name in (own_col, other_col)
            }
            return df.select(
                "bucket",
                F.pmod(F.xxhash64("vertex"), num_blocks[own_col]).alias(
                    f"block_of_{own_col}"
                ),
                F.explode(F.sequence(F.lit(0), num_blocks[other_col] - 1)).alias(
                    f"block_of_{other_col}"
                ),
                F.struct(
                    *("vertex", "group", "size", "unshared", "left"),
                    *("previous", "is_outsider", "bitmap"),
                ).alias(alias),
            )

        members = unresolved.join(self._linkable.select("vertex", "bitmap"), "vertex")
        tiles = build_join_side(
            members.filter("is_outsider"), "x", "outsiders", "members"
        ).join(
            build_join_side(members, "y", "members", "outsiders"),
            ["bucket", "block_of_outsiders", "block_of_members"],
        )
        x, y = F.col("x"), F.col("y")
        xor_words = (
            x["bitmap"][i].bitwiseXOR(y["bitmap"][i]) for i in range(BITMAP_WORDS)
        )
        min_distance = x["unshared"] + y["unshared"] + sum(map(F.bit_count, xor_words))
        return (
            tiles.filter(x["group"] != y["group"])
            .filter(~y["is_outsider"] | (x["vertex"] < y["vertex"]))
            # Skip pairs that also share the previous shingle, as its bucket already covers them.
            .filter(F.coalesce(x["previous"] != y["previous"], F.lit(True)))
            .filter(self._suffices(F.least(x["left"], y["left"])))
            .filter(self._suffices((x["size"] + y["size"] - min_distance) / 2))
            .select(
                F.least(x["vertex"], y["vertex"]).alias("a"),
                F.greatest(x["vertex"], y["vertex"]).alias("b"),
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass every prefix filter and meet the exact Jaccard threshold."""
        prefix_overlaps = F.zip_with(
            "x.other_prefixes", "y.other_prefixes", F.arrays_overlap
        )
        candidates = self._with_both(pairs, "other_prefixes").filter(
            F.forall(prefix_overlaps, lambda x: x)
        )
        intersection_size = F.size(F.array_intersect("x.shared", "y.shared"))
        jaccard = intersection_size / (
            F.col("x.size") + F.col("y.size") - intersection_size
        )
        return (
            self._with_both(candidates.select("a", "b"), "size", "shared")
            .filter(self._suffices(intersection_size))
            .select("a", "b", jaccard.alias("jaccard"))
        )

    def _merged(self, labels: DataFrame | None, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs, merge the components they connect and return updated labels."""
        edges = self._verified(pairs).select("a", "b")
        for endpoint in "ab":
            edges = (
                _with_group(edges, endpoint, labels)
                .drop(endpoint)
                .withColumnRenamed("group", endpoint)
            )
        components = connected_components(materialise(edges))
        if labels is None:
            return components
        relabelled = _with_group(
            labels.withColumnRenamed("group", "old"), "old", components
        ).drop("old")
        return materialise(
            relabelled.unionByName(components.join(labels, "vertex", "left_anti"))
        )

    def _suffices(self, intersection_size: Column) -> Column:
        """Check whether texts ``x`` and ``y`` meet the threshold at the given intersection size."""
        numerator, denominator = self._similarity.ratio
        return (numerator + denominator) * intersection_size.cast(
            "long"
        ) >= numerator * (F.col("x.size") + F.col("y.size"))

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join the given signature columns of ``a`` and ``b`` as structs ``x`` and ``y``."""
        texts = self._linkable.select("vertex", F.struct(*columns))
        return pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")

    def _named_texts(self) -> DataFrame:
        text_ids = self._members.groupBy("text_key").agg(
            F.min("doc_id").alias("text_id")
        )
        return self._texts.select("text_key", "vertex", "size").join(
            text_ids, "text_key"
        )

    def _per_document(self, texts: DataFrame, id_col: str) -> DataFrame:
        return self._members.join(texts, "text_key").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col(id_col))
            .otherwise(F.col("doc_id"))
            .alias(id_col),
        )


def _with_group(df: DataFrame, vertex_col: str, labels: DataFrame | None) -> DataFrame:
    """Add each vertex's component label as ``group``, defaulting to the vertex id if unlabelled."""
    if labels is None:
        return df.withColumn("group", F.col(vertex_col))
    labelled = df.join(
        labels.withColumnRenamed("vertex", vertex_col), vertex_col, "left"
    )
    return labelled.withColumn("group", F.coalesce("group", vertex_col))
