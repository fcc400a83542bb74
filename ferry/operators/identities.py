"""Ids that belong together because their rows share a phone number or an e-mail address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def phone_key(phone: Column) -> Column:
    """The last ten digits of a phone number; NULL with fewer than ten."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def email_key(email: Column) -> Column:
    """An e-mail address without outer spaces, in lower case; NULL without an ``@``."""
    address = F.lower(F.trim(email))
    return F.when(F.contains(address, F.lit("@")), address)


def shared_value_links(holders: DataFrame) -> DataFrame:
    """Links (u, v), u > v, from each id to the smallest id that holds the same value.

    ``holders`` has the columns id and value.  A value held by n ids gives n - 1 links.
    """
    distinct = holders.filter(F.col("value").isNotNull()).distinct()
    smallest = distinct.groupBy("value").agg(F.min("id").alias("v"))
    return distinct.join(smallest, "value").filter("id > v").select(F.col("id").alias("u"), "v").distinct()


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("root"))
    moved = links.join(smallest, "u").filter("v > root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.union(smallest.select("u", F.col("root").alias("v"))).distinct()


def smallest_connected(links: DataFrame) -> DataFrame:
    """Per linked node u (other than the smallest of its component) that smallest node, v.

    Alternates the two star operations of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until nothing changes; long chains shrink geometrically.  Each pass is
    written below the checkpoint folder, which keeps lineage short.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")

    def written(df: DataFrame, number: int) -> DataFrame:
        df.write.parquet(f"{folder}/pass-{number}")
        return spark.read.parquet(f"{folder}/pass-{number}")

    current, number = written(links, 0), 0
    while True:
        number += 1
        following = written(_link_smaller(_link_larger(current)), number)
        if following.count() == current.count() and following.join(current, ["u", "v"], "left_anti").isEmpty():
            return following
        current = following


def same_person(rows: DataFrame) -> DataFrame:
    """Per distinct id of ``rows`` (id, phone, email): the person it belongs to.

    Two ids are one person if they share a phone or an e-mail, directly or by a chain of
    such links.  Output: id, person_id (the person's smallest id) and ids (how many ids the
    person has).  Rows without an id are left out.
    """
    known = rows.filter(F.col("id").isNotNull())
    values = F.array(F.concat(F.lit("phone:"), phone_key(F.col("phone"))), F.concat(F.lit("email:"), email_key(F.col("email"))))
    roots = smallest_connected(shared_value_links(known.select("id", F.explode(values).alias("value"))))
    people = known.select("id").distinct().join(roots, F.col("id") == F.col("u"), "left").select(
        "id", F.coalesce("v", "id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids")), "person_id").select(
        "id", "person_id", "ids")


def move_orders(orders: DataFrame, ids: DataFrame, key: str = "CUST_ID") -> DataFrame:
    """All orders with the person's id for the customer's; unknown and NULL ids stay."""
    moved = orders.join(ids, key, "left").withColumn(key, F.coalesce("person_id", key))
    return moved.select(*orders.columns)


def merge_rows(rows: DataFrame, ids: DataFrame, orders: DataFrame, key: str = "CUST_ID") -> DataFrame:
    """One row for each person in ``ids`` (``key``, person_id): its ids, its orders and, in each other
    column, the value of the smallest id that has one.  Empty text counts as no value.

    Orders are counted by customer first, so a customer with many orders costs one row.
    """
    counts = ids.join(orders.groupBy(key).agg(F.count(F.lit(1)).alias("n")), key, "left").groupBy("person_id").agg(
        F.sort_array(F.collect_set(key)).alias("merged_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("orders"))

    def surviving(name: str, kind: str) -> Column:
        has_value = F.col(name).isNotNull() & (F.col(name) != "" if kind == "string" else F.lit(True))
        return F.min(F.when(has_value, F.struct(key, name)))[name].alias(name)

    values = rows.join(ids, key).groupBy("person_id").agg(*[surviving(c, t) for c, t in rows.dtypes if c != key])
    return counts.join(values, "person_id").withColumnRenamed("person_id", key)
