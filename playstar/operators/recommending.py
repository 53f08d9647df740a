"""The best new items for every user by the product of their factors, found block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

USER_BLOCK = 50_000
ITEM_BLOCK = 50_000
SCORED_USERS = 200


def best_unplayed(users: DataFrame, items: DataFrame, played: DataFrame, count: int) -> DataFrame:
    """(user, item, score, rank): each user's ``count`` items of the highest score among those not in ``played``.

    ``users`` (user, features) and ``items`` (item, features) are numbered from 0, with few
    gaps. A task scores one block of users against one block of items and knows what these
    users played of it, so only ``count`` items per user leave it. Equal scores rank by item.
    """
    user_blocks, item_blocks = ((table.agg(F.max(name)).first()[0] or 0) // size + 1
                                for table, name, size in ((users, "user", USER_BLOCK), (items, "item", ITEM_BLOCK)))
    none = F.lit(-1).cast("long")
    user, item = F.col("user").cast("long"), F.col("item").cast("long")
    in_user_block, in_item_block = F.floor(user / USER_BLOCK), F.floor(item / ITEM_BLOCK)

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    rows = (users.select(in_user_block.alias("users"), every(item_blocks).alias("items"), user.alias("user"), none.alias("item"), "features")
            .unionByName(items.select(every(user_blocks).alias("users"), in_item_block.alias("items"), none.alias("user"), item.alias("item"), "features"))
            .unionByName(played.select(in_user_block.alias("users"), in_item_block.alias("items"), user.alias("user"), item.alias("item"),
                                       F.lit(None).cast("array<float>").alias("features"))))

    def best(block: pd.DataFrame) -> pd.DataFrame:
        asking = block[block["item"] < 0].sort_values("user")
        offered = block[block["user"] < 0].sort_values("item")
        found = [pd.DataFrame({"user": np.zeros(0, np.int64), "item": np.zeros(0, np.int64), "score": np.zeros(0, np.float32)})]
        if len(asking) and len(offered):
            a, b = np.stack(asking["features"]), np.stack(offered["features"])
            user_ids, item_ids = asking["user"].to_numpy(), offered["item"].to_numpy()
            known = block[(block["user"] >= 0) & (block["item"] >= 0)].sort_values("user")
            row_of, column_of = np.searchsorted(user_ids, known["user"]), np.searchsorted(item_ids, known["item"])
            for start in range(0, len(a), SCORED_USERS):
                scores = a[start:start + SCORED_USERS] @ b.T
                own = slice(*np.searchsorted(row_of, [start, start + SCORED_USERS]))
                scores[row_of[own] - start, column_of[own]] = -np.inf
                least = np.partition(scores, -count, axis=1)[:, -count] if len(b) > count else np.full(len(scores), -np.inf)
                row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                order = np.lexsort((column, -scores[row, column], row))
                row, column = row[order], column[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < count
                row, column = row[first], column[first]
                found.append(pd.DataFrame({"user": user_ids[row + start], "item": item_ids[column], "score": scores[row, column]}))
        return pd.concat(found)

    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (rows.groupBy("users", "items").applyInPandas(best, "user long, item long, score float")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))
