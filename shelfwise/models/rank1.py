"""Deterministic rank-1 alternating least squares, written as DataFrame joins.

With one latent factor per user (``u``) and per product (``v``), each half
step of weighted-lambda ALS has a closed form. Starting from ``u = 1`` for
every user, each iteration sets, over the training rows:

    v[product] = sum(rating * u) / (sum(u * u) + reg * n)     n: the product's rows
    u[user]    = sum(rating * v) / (sum(v * v) + reg * n)     n: the user's rows

and a prediction is ``u * v``, unclipped. Unlike a randomly started solver the
result is exactly reproducible, so every query built on it can be checked.

The training rows are read once, reduced to one row per (user, product) and
kept by user. A user's factor is then a sum within its own partition, and a
product's factor needs one shuffle of partial sums, in which a product holding
a large share of all rows costs one row per partition. The product factors are
broadcast while their number allows it. The iterations are declared as one
plan and checkpointed every few iterations, which keeps plans short and bounds
what a lost executor replays.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import DEFAULT_MAX_BROADCAST_ROWS, join_lookup, literal_rows, materialize, release


@dataclass
class Rank1Model:
    """Fitted rank-1 factors: ``user_factors(<user_col>, u)`` and ``product_factors(<product_col>, v)``."""

    user_factors: DataFrame
    product_factors: DataFrame
    n_users: int
    n_products: int
    user_col: str = "user_id"
    product_col: str = "product_id"
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS

    def predict(self, rows: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add ``u * v`` to each row; rows whose user or product has no factor are dropped."""
        with_u = join_lookup(
            rows, self.user_factors, self.user_col,
            small_rows=self.n_users, max_broadcast_rows=self.max_broadcast_rows,
        )
        with_v = join_lookup(
            with_u, self.product_factors, self.product_col,
            small_rows=self.n_products, max_broadcast_rows=self.max_broadcast_rows,
        )
        return with_v.withColumn(prediction_col, F.col("u") * F.col("v")).drop("u", "v")

    def recommend_unseen(
        self,
        users: DataFrame,
        exclude: DataFrame,
        k: int,
        candidates: DataFrame | None = None,
    ) -> DataFrame:
        """Each user's ``k`` best products outside ``exclude`` (and inside ``candidates``).

        With one factor, a user's ranking of products is the global order of
        ``v``: descending when ``u > 0``, ascending when ``u < 0``, and by product
        key alone when ``u = 0``. So a user who excludes ``h`` products only
        needs the first ``k + h`` products of its direction. Those three short
        lists are cut from the product factors by top-k (no sort of all
        products), broadcast within a checked size, and each user joins only
        its own direction and depth; no user-by-product table is ever built.
        Returns ``user_col, rank, product_col, prediction``; ties in prediction
        go to the smaller product key.
        """
        uc, pc = self.user_col, self.product_col
        self.freeze()
        products = self.product_factors.select(pc, "v")
        if candidates is not None:
            products = products.join(candidates.select(pc).distinct(), pc, "left_semi")
        products = materialize(products)
        banned = exclude.select(uc, pc).distinct()
        wanted = join_lookup(users.select(uc).distinct(), self.user_factors, uc,
                             small_rows=self.n_users, max_broadcast_rows=self.max_broadcast_rows)
        per_user = join_lookup(banned, products.select(pc), pc, "left_semi",
                               max_broadcast_rows=self.max_broadcast_rows)
        per_user = per_user.groupBy(uc).agg(F.count(F.lit(1)).alias("_h"))
        wanted = wanted.join(per_user, uc, "left").select(
            uc, "u",
            (F.lit(k) + F.coalesce(F.col("_h"), F.lit(0))).alias("_depth"),
            F.when(F.col("u") > 0, F.lit("desc")).when(F.col("u") < 0, F.lit("asc"))
            .otherwise(F.lit("key")).alias("_dir"),
        )
        wanted = materialize(wanted)
        depth = wanted.agg(F.max("_depth")).first()[0]
        if depth is None:
            release(products, wanted)
            schema = f"{uc} {users.schema[uc].dataType.simpleString()}, rank INT, " \
                      f"{pc} {self.product_factors.schema[pc].dataType.simpleString()}, prediction DOUBLE"
            return literal_rows(users.sparkSession, [], schema)
        orders = {
            "desc": [F.col("v").desc(), F.col(pc).asc()],
            "asc": [F.col("v").asc(), F.col(pc).asc()],
            "key": [F.col(pc).asc()],
        }
        lists = None
        for name, order in orders.items():
            head = products.orderBy(*order).limit(depth)
            # At most `depth` rows: numbering them in one task is bounded.
            head = head.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
            head = head.withColumn("_dir", F.lit(name))
            lists = head if lists is None else lists.unionByName(head)
        lists = materialize(lists)
        joined = join_lookup(wanted, lists, "_dir", small_rows=3 * depth,
                             max_broadcast_rows=self.max_broadcast_rows)
        picked = joined.where(F.col("_pos") <= F.col("_depth"))
        picked = picked.join(banned, [uc, pc], "left_anti")
        scored = picked.select(uc, pc, (F.col("u") * F.col("v")).alias("prediction"))
        w = Window.partitionBy(uc).orderBy(F.col("prediction").desc(), F.col(pc).asc())
        ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        self._recommend_frames = [products, wanted, lists]
        return ranked.select(uc, "rank", pc, "prediction")

    def factors(self) -> DataFrame:
        """Both factor tables in one long form: ``side, id, factor``."""
        users = self.user_factors.select(
            F.lit("user").alias("side"), F.col(self.user_col).cast("bigint").alias("id"),
            F.col("u").alias("factor"),
        )
        products = self.product_factors.select(
            F.lit("product").alias("side"), F.col(self.product_col).cast("bigint").alias("id"),
            F.col("v").alias("factor"),
        )
        return users.unionByName(products)

    def freeze(self) -> Rank1Model:
        """Checkpoint the factors so later queries read them instead of refitting."""
        if getattr(self, "_frozen", False):
            return self
        if not getattr(self, "_products_frozen", False):
            self.product_factors = materialize(self.product_factors)
        rebuild = getattr(self, "_user_step", None)
        # Recompute u from the saved v, so the chain of iterations runs once.
        users = rebuild(self.product_factors) if rebuild is not None else self.user_factors
        self.user_factors = materialize(users)
        self._intermediate = getattr(self, "_intermediate", []) + [self.product_factors, self.user_factors]
        self._frozen = True
        return self

    def release(self) -> None:
        """Drop the cached factors and the cached training rows behind them."""
        release(self.user_factors, self.product_factors, *getattr(self, "_intermediate", []),
                *getattr(self, "_recommend_frames", []))


def _pairs_by_user(ratings: DataFrame, user_col: str, product_col: str, rating_col: str) -> DataFrame:
    """One row per (user, product) with its summed ``total`` and count ``n`` of ratings, kept by user.

    Repeats are added up before the rows are gathered by user, so a partition
    holds at most one row per product of any one user. The rows stay cached in
    that layout: every later grouping or join by user finds them in place.
    """
    rating = F.col(rating_col).cast("double")
    pairs = ratings.groupBy(user_col, product_col).agg(F.sum(rating).alias("total"), F.count(F.lit(1)).alias("n"))
    parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(parts, user_col).persist(StorageLevel.MEMORY_AND_DISK)


def _solve(rows: DataFrame, group_col: str, known: str, out_col: str, reg: float) -> DataFrame:
    """Each ``group_col``'s factor, given the other side's factor ``known`` on every pair."""
    return _solve_all(rows, group_col, {out_col: (known, reg)})


def _solve_all(rows: DataFrame, group_col: str, factors: dict[str, tuple[str, float]]) -> DataFrame:
    """Several models' factors of each ``group_col`` in one pass: ``{factor: (the other side's factor, reg)}``."""
    n = F.col("n")
    sums = [F.sum(n).alias("n")]
    for out_col, (known, _) in factors.items():
        f = F.col(known)
        sums += [F.sum(F.col("total") * f).alias(f"num_{out_col}"), F.sum(n * f * f).alias(f"sq_{out_col}")]
    return rows.groupBy(group_col).agg(*sums).select(group_col, *[
        F.try_divide(F.col(f"num_{out_col}"), F.col(f"sq_{out_col}") + F.lit(reg) * n).alias(out_col)
        for out_col, (_, reg) in factors.items()
    ])


def _factor_table_bounds(
    pairs: DataFrame, user_col: str, product_col: str, max_broadcast_rows: int
) -> tuple[int, int]:
    """Upper bounds on the number of users and products, for broadcast decisions.

    The number of pairs bounds both and is cheap; only when it exceeds the
    broadcast limit are the distinct counts estimated with sketches (padded
    past their error, so the bound still holds).
    """
    n_rows = pairs.count()
    if n_rows <= max_broadcast_rows:
        return n_rows, n_rows
    sizes = pairs.agg(
        F.approx_count_distinct(user_col, 0.02).alias("u"),
        F.approx_count_distinct(product_col, 0.02).alias("p"),
    ).first()
    return int(sizes["u"] * 1.1) + 1, int(sizes["p"] * 1.1) + 1


def fit_rank1(
    ratings: DataFrame,
    reg: float = 0.01,
    iterations: int = 5,
    user_col: str = "user_id",
    product_col: str = "product_id",
    rating_col: str = "rating",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    checkpoint_interval: int = 5,
    on_iteration: Callable[[int, Rank1Model], None] | None = None,
    callback_iterations: Collection[int] | None = None,
) -> Rank1Model:
    """Fit the rank-1 model on ``ratings`` (every row trains, repeats count).

    The ratings are read once: a first pass keeps one row per (user, product)
    and bounds how many users and products there are, which decides whether
    the product factors are small enough to broadcast. The iterations are
    declared as one plan: Spark runs them as a chain of shuffle stages inside
    the query that finally uses the factors, reusing any stage the plan needs
    twice. Every ``checkpoint_interval`` iterations, and at each iteration in
    ``callback_iterations`` (default: all, when ``on_iteration`` is given),
    the factors are checkpointed, so a lost executor never replays more than
    that many iterations and plans stay short. ``on_iteration(i, model)`` then
    sees the factors after iteration ``i``; to compare several iteration counts
    or regularisations, :func:`fit_trials` is cheaper. The last product factors are saved unless
    a callback is given, and the user factors are a plan over them; call
    :meth:`Rank1Model.freeze` before using them in several queries, and
    :meth:`Rank1Model.release` to drop the kept pairs after the last one.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    pairs = _pairs_by_user(ratings, user_col, product_col, rating_col)
    n_users, n_products = _factor_table_bounds(pairs, user_col, product_col, max_broadcast_rows)

    def user_step(v: DataFrame) -> DataFrame:
        known = join_lookup(pairs, v, product_col, small_rows=n_products, max_broadcast_rows=max_broadcast_rows)
        return _solve(known, user_col, "v", "u", reg)

    def product_step(u: DataFrame) -> DataFrame:
        # Both sides lie by user already, so only the partial sums move.
        return _solve(pairs.join(u.hint("shuffle_hash"), user_col), product_col, "u", "v", reg)

    watch = None if callback_iterations is None else set(callback_iterations)
    u = None
    kept: list[DataFrame] = []
    for i in range(1, iterations + 1):
        # Every u starts at 1.
        v = _solve(pairs.withColumn("u", F.lit(1.0)), product_col, "u", "v", reg) if i == 1 else product_step(u)
        u = user_step(v)
        report = on_iteration is not None and (watch is None or i in watch)
        if report or (i % checkpoint_interval == 0 and i < iterations):
            v = materialize(v)
            u = materialize(user_step(v))
            release(*kept)
            kept = [u, v]
        if report:
            on_iteration(
                i, Rank1Model(u, v, n_users, n_products, user_col, product_col, max_broadcast_rows)
            )
    saved = bool(kept) and kept[0] is u
    if on_iteration is None and not saved:
        # Both factor tables start from v: saved once, the iterations run once.
        v = materialize(v)
        u = user_step(v)
        release(*kept)
        kept = [v]
    model = Rank1Model(u, v, n_users, n_products, user_col, product_col, max_broadcast_rows)
    model._intermediate = [*kept, pairs]
    model._frozen = saved
    model._products_frozen = on_iteration is None
    model._user_step = user_step
    return model


@dataclass
class Rank1Trials:
    """Several fitted rank-1 models side by side: trial ``k`` has the factors ``u<k>`` and ``v<k>``."""

    user_factors: DataFrame
    product_factors: DataFrame
    n_users: int
    n_products: int
    user_col: str
    product_col: str
    max_broadcast_rows: int
    kept: list[DataFrame]

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add every trial's factors to each row; rows whose user or product has none are dropped."""
        # Products first: where they are broadcast, unknown ones are gone before rows move to their users.
        with_v = join_lookup(rows, self.product_factors, self.product_col,
                             small_rows=self.n_products, max_broadcast_rows=self.max_broadcast_rows)
        return join_lookup(with_v, self.user_factors, self.user_col,
                           small_rows=self.n_users, max_broadcast_rows=self.max_broadcast_rows)

    def release(self) -> None:
        """Drop the cached training rows and factors."""
        release(*self.kept)


def fit_trials(
    ratings: DataFrame,
    trials: Sequence[tuple[float, int]],
    user_col: str = "user_id",
    product_col: str = "product_id",
    rating_col: str = "rating",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> Rank1Trials:
    """Fit the rank-1 model for every ``(reg, iterations)`` of ``trials`` on the same ratings.

    All regularisations advance together, so an iteration passes over the
    training rows once for all of them, and a fit to ``n`` iterations gives the
    trials with fewer on its way. Each iteration saves its product factors
    before anything reads them, so no iteration is ever computed twice. The user
    factors of all trials follow from these in one last pass.
    """
    if not trials or min(iterations for _, iterations in trials) < 1:
        raise ValueError("at least one trial is needed, each of at least 1 iteration")
    pairs = _pairs_by_user(ratings, user_col, product_col, rating_col)
    n_users, n_products = _factor_table_bounds(pairs, user_col, product_col, max_broadcast_rows)

    def user_step(v: DataFrame, factors: dict[str, tuple[str, float]]) -> DataFrame:
        known = join_lookup(pairs, v, product_col, small_rows=n_products, max_broadcast_rows=max_broadcast_rows)
        return _solve_all(known, user_col, factors)

    last: dict[float, int] = {}
    for reg, iterations in trials:
        last[reg] = max(iterations, last.get(reg, 0))
    name = {reg: str(i) for i, reg in enumerate(last)}
    steps: list[DataFrame] = []
    products = None
    for i in range(1, max(last.values()) + 1):
        regs = [reg for reg in last if last[reg] >= i]
        if not steps:
            # Every u starts at 1.
            known = pairs.select("*", *[F.lit(1.0).alias(f"u_{name[r]}") for r in regs])
        else:
            u = user_step(steps[-1], {f"u_{name[r]}": (f"v_{name[r]}", r) for r in regs})
            known = pairs.join(u.hint("shuffle_hash"), user_col)
        steps.append(materialize(_solve_all(known, product_col, {f"v_{name[r]}": (f"u_{name[r]}", r) for r in regs})))
        done = [F.col(f"v_{name[r]}").alias(f"v{k}") for k, (r, iterations) in enumerate(trials) if iterations == i]
        if done:
            found = steps[-1].select(product_col, *done)
            products = found if products is None else products.join(found, product_col)
    products = materialize(products.select(product_col, *[f"v{k}" for k in range(len(trials))]))
    release(*steps)
    users = user_step(products, {f"u{k}": (f"v{k}", reg) for k, (reg, _) in enumerate(trials)})
    return Rank1Trials(users, products, n_users, n_products, user_col, product_col, max_broadcast_rows, [products, pairs])


def rank1_factor_ctes(source: str, iterations: int, reg: float, prefix: str = "") -> str:
    """DuckDB/ANSI SQL common table expressions computing the same factors.

    Produces ``<prefix>v1 .. <prefix>v<iterations>`` (``product_id, v``) and
    ``<prefix>u1 .. <prefix>u<iterations>`` (``user_id, u``) over the table
    ``source(user_id, product_id, rating)``. Used as a cross-engine check.
    """
    parts = [
        f"{prefix}v1 AS (SELECT product_id, sum(rating) / (count(*) + {reg!r} * count(*)) AS v "
        f"FROM {source} GROUP BY product_id)"
    ]
    for i in range(1, iterations + 1):
        if i > 1:
            parts.append(
                f"{prefix}v{i} AS (SELECT t.product_id, sum(t.rating * f.u) / "
                f"(sum(f.u * f.u) + {reg!r} * count(*)) AS v FROM {source} t "
                f"JOIN {prefix}u{i - 1} f ON t.user_id = f.user_id GROUP BY t.product_id)"
            )
        parts.append(
            f"{prefix}u{i} AS (SELECT t.user_id, sum(t.rating * f.v) / "
            f"(sum(f.v * f.v) + {reg!r} * count(*)) AS u FROM {source} t "
            f"JOIN {prefix}v{i} f ON t.product_id = f.product_id GROUP BY t.user_id)"
        )
    return ",\n".join(parts)
