"""How often two things occur with the same owner, counted without listing every owner's pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.ranking import dense_index
from folio.session import written


def _combined(parts: list[np.ndarray], width: int) -> pd.DataFrame:
    codes, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pd.DataFrame({"a": codes // width, "b": codes % width, "n": counts})


def count_together(owned: DataFrame, owner: str, thing: str, least: int, buffer: int = 4_000_000) -> DataFrame:
    """Pairs of things with at least ``least`` common owners: a, b (a < b), n_both, n_a and n_b.

    ``owned`` has distinct pairs of owner and thing.  Things with fewer owners than ``least`` can't be
    in such a pair and go first.  With N rows at most N / least things remain, which also bounds what
    one owner brings, however many rows they have.  Each task adds up the pairs of its owners,
    ``buffer`` at a time, before anything is shuffled.
    """
    counts = owned.groupBy(thing).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    things = written(dense_index(counts, [thing], "number", index_type="long"), "things")
    width = things.count() + 1
    sets = owned.join(things, thing).groupBy(owner).agg(F.collect_list("number").alias("numbers")).where(F.size("numbers") > 1).select("numbers")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for numbers in batch["numbers"]:
                numbers = np.sort(np.asarray(numbers, np.int64))
                for i in range(len(numbers) - 1):
                    parts.append(numbers[i] * width + numbers[i + 1:])
                    held += len(numbers) - i - 1
                    if held >= buffer:
                        yield _combined(parts, width)
                        parts, held = [], 0
        if parts:
            yield _combined(parts, width)

    both = sets.mapInPandas(pairs, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n_both")).where(F.col("n_both") >= least)
    named = lambda x: things.select(F.col("number").alias(x), F.col(thing).alias(f"{x}_name"), F.col("n").alias(f"n_{x}"))
    return (both.join(named("a"), "a").join(named("b"), "b")
            .select(F.col("a_name").alias("a"), F.col("b_name").alias("b"), "n_both", "n_a", "n_b"))
