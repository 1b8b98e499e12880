"""Graph algorithms on users linked by shared identifiers.

User pairs are never enumerated: values propagate from users to identifiers and back, so a terminal
with a million users costs a million rows. Each iteration is materialised to the shared folder.
"""

from itertools import count
from math import inf, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import Lookup, join_lookup, join_skewed
from tillroll.operators.skew import find_hot_key_hashes
from tillroll.operators.unify import union_all
from tillroll.workspace import IntermediateTable, limit_partitions, materialise

# Optimal Polyak heavy-ball step size and momentum for eigenvalues between 1/2 and 1. They reduce
# the error sixfold per iteration, whereas plain fixed-point iteration only halves it.
_STEP_SIZE = 4 / (1 + sqrt(0.5)) ** 2
_MOMENTUM = ((1 - sqrt(0.5)) / (1 + sqrt(0.5))) ** 2

# Pruning settled users from a search rewrites its edges, which costs about one iteration.
_STEPS_PER_PRUNING = 4


class UserGraph:
    """A bipartite graph built from distinct (``user_id``, ``identifier``) edges.

    Most identifiers have a single user. These link no users and are excluded.
    """

    def __init__(self, edges: DataFrame):
        self._all_uses = edges
        shared_identifiers = (
            edges.groupBy("identifier")
            .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
            .filter(F.col("users") > 1)
            .drop("users")
        )
        shared_edges = Lookup.of(
            join_lookup(edges, shared_identifiers, ["identifier"], "inner")
        )
        self._uses = shared_edges.rows
        self._hot = {
            key: (
                []
                if shared_edges.is_small
                else find_hot_key_hashes(shared_edges.rows, [key])
            )
            for key in ("user_id", "identifier")
        }

    def groups(self) -> DataFrame:
        """Label each linked user with a ``group`` that identifies their connected component."""
        star_edges = self._uses.select(
            F.col("user_id").alias("a"), F.col("first_user").alias("b")
        )
        return connected_components(star_edges).withColumnRenamed("vertex", "user_id")

    def nearest(self, sources: DataFrame) -> DataFrame:
        """Find each reachable user's nearest ``source`` and ``hops``. Ties go to the lowest ID.

        Chains of users are first compressed into shortcut edges, in O(log length) iterations.
        Distances then propagate from all sources at once, each iteration expanding only the users
        updated by the previous one, until there are none. Users whose distance is final are pruned
        along with their edges, so the long tail of the search processes fewer and fewer rows.
        """
        best = F.min(F.struct("hops", "source"))
        is_updated = F.col("is_news")
        initial_state = {
            "hops": F.lit(0),
            "source": F.col("user_id"),
            "is_news": F.lit(True),
        }
        distances = materialise(sources.select("user_id").withColumns(initial_state))
        hub_edges, shortcuts = self._crowds_and_jumps(distances)
        settled: list[DataFrame] = []
        for iteration in count(1):
            frontier = distances.filter(is_updated)
            via_hubs = self._exchange(frontier, best.alias("best"), hub_edges).select(
                "user_id", (F.col("best.hops") + 1).alias("hops"), "best.source"
            )
            via_shortcuts = self._join(frontier, "user_id", shortcuts).select(
                F.col("reaches").alias("user_id"),
                F.expr("hops + length AS hops"),
                "source",
            )
            previous_best = F.min(
                F.when(is_updated.isNotNull(), F.struct("hops", "source"))
            )
            checkpoint = IntermediateTable(
                union_all(distances, via_hubs, via_shortcuts)
                .groupBy("user_id")
                .agg(
                    best.alias("best"),
                    (~best.eqNullSafe(previous_best)).alias("is_news"),
                )
                .select("user_id", "best.*", "is_news"),
                news=F.count_if(is_updated),
                frontier=F.min(F.when(is_updated, F.col("hops"))),
            )
            distances = checkpoint.rows
            if not checkpoint.measures["news"]:
                return union_all(*settled, distances).drop("is_news")
            if iteration % _STEPS_PER_PRUNING == 0:
                # Every future candidate distance is at least one hop beyond the frontier.
                is_settled = ~is_updated & (
                    F.col("hops") <= checkpoint.measures["frontier"]
                )
                newly_settled = distances.filter(is_settled)
                distances = distances.filter(~is_settled)
                settled.append(newly_settled)
                hub_edges = self._without(newly_settled, hub_edges, "user_id")
                shortcuts = self._without(
                    newly_settled, shortcuts, "user_id", "reaches"
                )

    def blend(self, users: DataFrame, tolerance: float = 1e-10) -> DataFrame:
        """Add a propagated ``score`` to rows of ``user_id`` and ``own``, within ``tolerance``.

        A user's score is half ``own`` and half the mean over their identifiers of the mean score
        of each identifier's users. Users with no shared identifiers keep ``own``.
        """
        users = materialise(users)
        degrees = (
            self._uses.select("user_id", F.lit(True).alias("is_shared"))
            .union(self._all_uses.select("user_id", F.lit(False)))
            .groupBy("user_id")
            .agg(F.count_if("is_shared").alias("shared"), F.count("*").alias("weight"))
            .filter(F.col("shared") > 0)
        )
        # With n identifiers, s of them shared: (n + s) * score = n * own + sum(shared means).
        state = degrees.join(users, "user_id").select(
            "user_id",
            "weight",
            ((F.col("weight") - F.col("shared")) * F.col("own")).alias("anchor"),
            F.col("own").alias("score"),
            F.lit(0.0).alias("move"),
        )
        solved = (F.col("anchor") + F.col("received")) / F.col("weight")
        residual = solved - F.col("score")
        delta = _STEP_SIZE * residual + _MOMENTUM * F.col("move")
        updates = dict(
            solved=solved,
            error=F.abs(residual),
            move=delta,
            score=F.col("score") + delta,
        )
        while True:
            means = self._exchange(state, F.avg("score").alias("mean"))
            summed_means = means.groupBy("user_id").agg(F.sum("mean").alias("received"))
            next_state = (
                state.join(summed_means, "user_id")
                .withColumns(updates)
                .drop("received")
            )
            checkpoint = IntermediateTable(next_state, error=F.max("error"))
            state = checkpoint.rows
            # A fixed-point step at least halves the error, so the residual bounds it for "solved".
            if (checkpoint.measures["error"] or 0.0) <= tolerance:
                return users.join(state, "user_id", "left").select(
                    *users.columns, F.coalesce("solved", "own").alias("score")
                )

    def _crowds_and_jumps(self, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges of hubs (identifiers with 3+ users), and shortcuts for the rest."""
        degrees = self._uses.groupBy("identifier").agg(F.count("*").alias("users"))
        edges = materialise(self._join(degrees, "identifier"))
        user = "user_id"
        other = "first_user"
        hub_edges = edges.filter("users > 2").select("user_id", "identifier")
        pairs = edges.filter((F.col("users") == 2) & (F.col(user) != F.col(other)))
        user_edges = (
            pairs.select(user, other).union(pairs.select(other, user)).distinct()
        )
        user_edges = materialise(user_edges.toDF("user_id", "reaches"))
        interior_flags = (
            union_all(user_edges, hub_edges.select(user), sources.select(user))
            .groupBy(user)
            .agg(((F.count("*") == 2) & (F.count("reaches") == 2)).alias("is_inside"))
        )
        flagged_edges = self._join(interior_flags, "user_id", user_edges)
        return hub_edges, _extend_links_to_chain_ends(flagged_edges)

    def _without(
        self, users: DataFrame, edges: DataFrame, *endpoints: str
    ) -> DataFrame:
        """Drop edges with one of ``users`` at any of ``endpoints``, and materialise the result."""
        for endpoint in endpoints:
            excluded = users.select(F.col("user_id").alias(endpoint))
            edges = join_skewed(
                edges, excluded, [endpoint], "left_anti", self._hot["user_id"]
            )
        return materialise(edges)

    def _exchange(
        self, values: DataFrame, agg_expr: Column, edges: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate user values per identifier, and join the result back to each of its users."""
        aggregated = (
            self._join(values, "user_id", edges).groupBy("identifier").agg(agg_expr)
        )
        return self._join(aggregated, "identifier", edges)

    def _join(
        self, lookup_df: DataFrame, key: str, edges: DataFrame | None = None
    ) -> DataFrame:
        """Join the graph's edges, or others with the same hot keys, to a uniquely keyed lookup."""
        edges = self._uses if edges is None else edges
        return join_skewed(edges, lookup_df, [key], "inner", self._hot[key])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the edges (``a``, ``b``) with its component's leader as ``group``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex merges into its
    lowest-hash neighbour, which shrinks any graph, including long chains, by a constant factor per
    level. The labels are then propagated back down the levels.

    On every other level, a vertex cannot choose itself. This contracts a star to a single edge at
    once, where otherwise half of its leaves would remain.
    """
    levels: list[tuple[Lookup, int]] = []
    num_edges = edges.count()
    while num_edges or not levels:
        seed = F.lit(len(levels))
        a, b = (
            F.struct(F.xxhash64(seed, end), F.col(end).alias("vertex")) for end in "ab"
        )
        targets = [F.least(a, b)] * 2 if len(levels) % 2 else [b, a]
        candidates = edges.select(
            F.stack(F.lit(2), "a", targets[0], "b", targets[1]).alias("vertex", "lot")
        )
        assignments = candidates.groupBy("vertex").agg(
            F.min("lot")["vertex"].alias("group")
        )
        leaders = Lookup.of(limit_partitions(assignments, num_edges))
        levels.append((leaders, num_edges))
        mapped = edges
        for end in "ab":
            mapped = leaders.renamed(vertex=end, group=f"to_{end}").join(
                mapped, [end], like=edges
            )
        cross_edges = (
            mapped.filter(F.col("to_a") != F.col("to_b"))
            .select(
                F.least("to_a", "to_b").alias("a"),
                F.greatest("to_a", "to_b").alias("b"),
            )
            .distinct()
        )
        contracted = IntermediateTable(
            limit_partitions(cross_edges, num_edges), edges=F.count("*")
        )
        edges = contracted.rows
        num_edges = contracted.measures["edges"]

    labels, _ = levels.pop()
    for leaders, level_size in reversed(levels):
        with_parent = labels.renamed(group="top", vertex="group").join(
            leaders.rows, ["group"]
        )
        propagated = with_parent.select(
            "vertex", F.coalesce("top", "group").alias("group")
        )
        labels = Lookup.of(limit_partitions(propagated, level_size))
    return labels.rows


def _extend_links_to_chain_ends(edges: DataFrame) -> DataFrame:
    """Extend each edge backwards until it starts at a chain endpoint (``is_inside`` is false).

    Returns shortcuts from ``user_id`` to ``reaches``, with their ``length``. Uses pointer jumping:
    a shortcut that starts inside a chain is appended to the one arriving from the other side, which
    doubles its length. Shortcuts in an isolated cycle never reach an endpoint and are dropped.
    """
    # Each shortcut also tracks the second and second-to-last users on its path.
    path_cols = {
        "length": F.lit(1),
        "second": F.col("reaches"),
        "before": F.col("user_id"),
    }
    shortcuts = edges.withColumns(path_cols)
    num_unfinished = inf
    while True:
        checkpoint = IntermediateTable(shortcuts, unfinished=F.count_if("is_inside"))
        finished = checkpoint.rows.filter("NOT is_inside")
        if checkpoint.measures["unfinished"] in (0, num_unfinished):
            return finished.select("user_id", "reaches", "length")
        num_unfinished = checkpoint.measures["unfinished"]
        incoming = checkpoint.rows.select("reaches", F.struct("*")).toDF(
            "user_id", "first"
        )
        doubled = (
            checkpoint.rows.filter("is_inside")
            .join(incoming, "user_id")
            .filter("first.before <> second")
            .select(
                *(
                    "first.user_id",
                    "first.second",
                    "first.is_inside",
                    "before",
                    "reaches",
                ),
                F.expr("first.length + length AS length"),
            )
        )
        shortcuts = finished.unionByName(doubled).hint("rebalance")
