"""Top-N recommendations of unseen items for each user.

An additive model ranks items identically for all users, so no user-item cross join is needed.
Items are ranked once and grouped into pages of 32 ranks. A user's history is encoded as one
bitmask per page that contains a seen item, and the recommendations are the first unset bits.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyfit.operators.joins import anti_join, lookup, semi_join
from tallyfit.operators.running import with_running_totals
from tallyfit.operators.top import top_per_group
from tallyfit.sources.scratch import Measured, materialize

_PAGE_SIZE = 32
# Scores are rounded to this many decimals for ranking; ties are broken by ascending item_id.
_DECIMALS = 9


def recommend_unseen_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    count: int = 10,
    shortlist: int = 256,
) -> DataFrame:
    """Return up to ``count`` rows of ``user_id``, ``position``, ``item_id`` and ``score`` per user.

    ``users`` must have distinct non-null ids, ``items`` has ``item_id`` and ``score``, and ``seen``
    has the user-item pairs to exclude. The top ``shortlist`` items cover most users without
    shuffling ``seen``; users with too few unseen items among them fall back to the full ranking.
    """
    items = items.selectExpr(
        "item_id", "score", f"-round(score, {_DECIMALS}) AS order", "1 AS one"
    )
    sort_cols = ["order", "item_id"]
    seen = seen.select("user_id", "item_id")
    top_items = items.orderBy(*sort_cols).limit(shortlist)
    top_items = top_items.selectExpr(
        "sort_array(collect_list(struct(order, item_id, score))) AS best"
    )
    top_items = materialize(
        top_items.selectExpr("posexplode(best) AS (rank, item)").select(
            "rank", "item.*"
        )
    )
    recs = _select_top_unseen(users, seen, top_items, count)
    if top_items.rows < shortlist:
        return recs

    recs = materialize(recs).frame
    fallback_users = materialize(
        anti_join(users, recs.filter(f"position = {count}"), ["user_id"])
    )
    if fallback_users.rows == 0:
        return recs
    ranked = with_running_totals(items, [], sort_cols, ["one"]).withColumn(
        "rank", expr("running_one - 1")
    )
    fallback_seen = semi_join(seen, fallback_users.frame, ["user_id"])
    fallback_recs = _select_top_unseen(
        fallback_users.frame, fallback_seen, materialize(ranked), count
    )
    return anti_join(recs, fallback_users.frame, ["user_id"]).unionByName(fallback_recs)


def _select_top_unseen(
    users: DataFrame, seen: DataFrame, ranked: Measured, count: int
) -> DataFrame:
    """Return each user's top ``count`` unseen items from ``ranked``, whose ranks are zero-based."""
    ranked = ranked.narrowed_to(
        ranked.frame.selectExpr("item_id", "bigint(rank) AS rank", "score")
    )
    seen_masks = (
        lookup(seen, ranked, ["item_id"])
        .filter("rank IS NOT NULL")
        .groupBy("user_id", expr(f"rank div {_PAGE_SIZE} AS page"))
        .agg(expr(f"bit_or(shiftleft(1L, int(rank % {_PAGE_SIZE}))) AS taken"))
        .join(users, "user_id", "left_semi")
    )
    # A run of unseen ranks starts at rank 0, or in or just after a page with a seen item, so only
    # those pages and the next few are candidates. A fully seen sentinel page at -1 covers rank 0.
    full_mask = 2**_PAGE_SIZE - 1
    sentinel_pages = users.selectExpr(
        "user_id", "-1L AS page", f"{full_mask}L AS taken"
    )
    candidate_pages = (
        seen_masks.unionByName(sentinel_pages)
        .withColumn("ahead", expr(f"explode(sequence(0, {-(-count // _PAGE_SIZE)}))"))
        .groupBy("user_id", expr("page + ahead AS page"))
        .agg(expr("bit_or(IF(ahead = 0, taken, 0)) AS taken"))
        .filter(f"taken != {full_mask}")
    )
    window_sql = "PARTITION BY user_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_sql = f"coalesce(sum({_PAGE_SIZE} - bit_count(taken)) OVER ({window_sql}), 0) AS picked"
    bits_sql = f"explode(sequence(0, least({_PAGE_SIZE}, {count} + bit_count(taken)) - 1)) AS bit"
    position_sql = (
        "int(picked + bit + 1 - bit_count(taken % shiftleft(1L, bit))) AS position"
    )
    recs = (
        top_per_group(candidate_pages, ["user_id"], ["page"], count)
        .selectExpr("user_id", "page", "taken", offset_sql)
        .selectExpr("*", bits_sql)
        .filter("getbit(taken, bit) = 0")
        .selectExpr("user_id", position_sql, f"page * {_PAGE_SIZE} + bit AS rank")
        .filter(f"position <= {count} AND rank < {ranked.rows}")
    )
    return lookup(recs, ranked, ["rank"]).select(
        "user_id", "position", "item_id", "score"
    )
