"""Keyword search over sale rows and the search report's breakdowns.

Tokens are lower-cased (Unicode rules); each Han character is a token of
its own and every other run of letters and digits is one token.  A sale
matches a keyword when its product name holds every keyword token; a
keyword without tokens matches nothing.  Hits are ordered by the number of
tokens in the name (shorter names first), then by order_detail_id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import name_tokens
from shopstream.operators.ranking import global_positions


def keyword_tokens(keyword: str):
    """Distinct tokens of a keyword, as a constant array expression."""
    return F.array_distinct(name_tokens(F.lit(keyword)))


def matches(keyword: str):
    """Predicate: the row's sku_name holds every token of ``keyword``."""
    wanted = keyword_tokens(keyword)
    have = name_tokens("sku_name")
    return (F.col("sku_name").isNotNull() & (F.size(wanted) > 0)
            & F.forall(wanted, lambda t: F.array_contains(have, t)))


def hits_of(sales: DataFrame, day, keyword: str) -> DataFrame:
    """Sales of one day whose product name holds every keyword token."""
    return sales.where((F.col("dt") == day) & matches(keyword))


def positioned(hits: DataFrame) -> DataFrame:
    """Hits with their 1-based position in the paging order."""
    keyed = hits.withColumn("name_tokens", F.size(name_tokens("sku_name")))
    return global_positions(keyed, [F.asc("name_tokens"), F.asc("order_detail_id")]) \
        .drop("name_tokens")


def search(sales: DataFrame, day, keyword: str) -> DataFrame:
    """Hits of one day with their 1-based position in the paging order."""
    return positioned(hits_of(sales, day, keyword))


def by_relevance(sales: DataFrame, day, keyword: str, saturation: float = 1.2,
                 length_share: float = 0.75) -> DataFrame:
    """Hits of one day with their BM25 ``score`` and their position by it.

    The index is all ``sales`` whose name has a token.  A token's weight falls with
    the rows that hold it; repeats count less and less, and long names dilute.
    """
    wanted = sales.sparkSession.range(1).select(keyword_tokens(keyword)).first()[0]
    index = sales.withColumn("tokens", name_tokens("sku_name")).where(F.size("tokens") > 0)
    held = [F.count_if(F.array_contains("tokens", t)) for t in wanted]
    rows, average, *held = index.agg(F.count(F.lit(1)), F.avg(F.size("tokens")), *held).first()

    def weight(token: str, n: int):
        times = F.size(F.filter("tokens", lambda x: x == F.lit(token)))
        dilution = 1 - length_share + length_share * F.size("tokens") / F.lit(average)
        return (F.lit(math.log(1 + (rows - n + 0.5) / (n + 0.5)) * (saturation + 1))
                * times / (times + saturation * dilution))

    score = sum((weight(t, n) for t, n in zip(wanted, held)), F.lit(0.0))
    scored = hits_of(index, day, keyword).withColumn("score", F.round(score, 6)).drop("tokens")
    return global_positions(scored, [F.desc("score"), F.asc("order_detail_id")])


def percent(n, total):
    """Share of n in total as a percentage to one decimal, rounded half up."""
    return F.when(total > 0, F.floor(n * 1000.0 / total + 0.5) / 10.0).otherwise(F.lit(0.0))


def report(hits: DataFrame, page: int, size: int, top_genders: int = 2,
           top_ages: int = 100) -> DataFrame:
    """One row: hit count, gender and age-band shares, and one page of ids.

    ``hits`` are unordered: counts are reduced to (gender, age) first and
    the facets work on that small table (bounded by distinct genders and
    ages); the page is the top ``page * size`` hits in paging order.  The pieces are one row
    each and are merged with a union and one aggregate, not a join.
    """
    counts = hits.groupBy("user_gender", "user_age").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    genders = (counts.where(F.col("user_gender").isNotNull()).groupBy("user_gender")
               .agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), F.asc("user_gender")).limit(top_genders)
               .agg(F.sum(F.when(F.col("user_gender") == "M", F.col("n"))).alias("n_m"),
                    F.sum(F.when(F.col("user_gender") == "F", F.col("n"))).alias("n_f")))
    ages = (counts.groupBy("user_age").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), F.asc("user_age")).limit(top_ages)
            .agg(F.sum(F.when(F.col("user_age") < 20, F.col("n"))).alias("n_young"),
                 F.sum(F.when(F.col("user_age").between(20, 30), F.col("n"))).alias("n_mid"),
                 F.sum(F.when(F.col("user_age") > 30, F.col("n"))).alias("n_old")))
    first, last = (page - 1) * size + 1, page * size
    # the page is a top-k: the first page * size hits in paging order, taken
    # per partition before anything is gathered; only those rows are numbered
    order = [F.asc("name_tokens"), F.asc("order_detail_id")]
    top = (hits.select("order_detail_id", F.size(name_tokens("sku_name")).alias("name_tokens"))
           .orderBy(*order).limit(last))
    page_ids = (top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
                .where(F.col("position") >= first)
                .agg(F.sort_array(F.collect_list(F.struct("position", "order_detail_id")))
                     .alias("page")))
    cols = ["total", "n_m", "n_f", "n_young", "n_mid", "n_old"]

    def piece(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast("bigint").alias(c) if c in df.columns
                           else F.lit(None).cast("bigint").alias(c) for c in cols],
                         (F.col("page") if "page" in df.columns else F.lit(None).cast(
                             "array<struct<position:int,order_detail_id:string>>")).alias("page"))

    merged = (piece(total).unionByName(piece(genders)).unionByName(piece(ages))
              .unionByName(piece(page_ids))
              .agg(*[F.max(c).alias(c) for c in cols], F.max("page").alias("page")))
    t = F.col("total")
    return merged.select(
        t.alias("total"),
        percent(F.coalesce("n_m", F.lit(0)), t).alias("male_share"),
        percent(F.coalesce("n_f", F.lit(0)), t).alias("female_share"),
        percent(F.coalesce("n_young", F.lit(0)), t).alias("age_under_20_share"),
        percent(F.coalesce("n_mid", F.lit(0)), t).alias("age_20_30_share"),
        percent(F.coalesce("n_old", F.lit(0)), t).alias("age_over_30_share"),
        F.coalesce(F.transform("page", lambda s: s["order_detail_id"]),
                   F.array().cast("array<string>")).alias("page"))
