"""Giving every mailbox a night, so that no server has more to copy than a night allows.

Within a wave, mailboxes are taken by falling copy time, and each gets the first night on which its
servers still have room. A task reads a wave's mailboxes in this order as a stream and keeps only what
every server has to copy each night, not the mailboxes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hours_for(size: Column, items: Column, per_hour: Column, items_per_hour: Column) -> Column:
    """How long a server copies: held up by its bytes or its items; NULL without a measured byte rate."""
    return F.when(per_hour > 0, F.greatest(size / per_hour, F.when(items_per_hour > 0, items / items_per_hour)))


class ServerNights:
    """What one server has to copy on each night of a wave."""

    def __init__(self, per_hour: int, items_per_hour: int | None):
        self._rates = per_hour, items_per_hour
        self._size, self._items, self._users = (np.zeros(8, "i8") for _ in range(3))

    def has_room(self, size: int, items: int, window: float, nights: int) -> np.ndarray:
        """For each of the first ``nights``, whether the copies fit, or have the server to themselves."""
        while len(self._size) < nights:
            self._size, self._items, self._users = (np.concatenate([a, np.zeros_like(a)]) for a in (self._size, self._items, self._users))
        per_hour, items_per_hour = self._rates
        fits = (self._size[:nights] + size) / per_hour <= window
        if items_per_hour and items_per_hour > 0:
            fits &= (self._items[:nights] + items) / items_per_hour <= window
        return fits | (self._users[:nights] == 0)

    def add(self, night: int, size: int, items: int) -> None:
        self._size[night] += size
        self._items[night] += items
        self._users[night] += 1


def _first_nights(window: float):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave, servers, used = None, {}, 0
        for batch in batches:
            nights = []
            for own_wave, copies in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if own_wave != wave:
                    wave, servers, used = own_wave, {}, 0
                free = np.ones(used + 1, bool)
                for c in copies:
                    server = servers.setdefault(c["Server"], ServerNights(c["BytesPerHour"], c["ItemsPerHour"]))
                    free &= server.has_room(c["bytes"], c["items"], window, used + 1)
                night = int(free.argmax())  # the night after the last one is free on every server
                for c in copies:
                    servers[c["Server"]].add(night, c["bytes"], c["items"])
                used = max(used, night + 1)
                nights.append(night + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nights, pa.int32()), batch.column(3)],
                                             names=["Wave", "_uk", "night", "hours"])
    return assign


def calendar(members: DataFrame, copies: DataFrame, rates: DataFrame, window: float) -> DataFrame:
    """A night for every member (``Wave``, ``_uk``): (``Wave``, ``_uk``, ``night``, ``hours``).

    ``copies`` says what a member has on each server. Servers without a measured rate set no limit. ``hours`` is what the member
    takes alone, NULL without a rated copy. A wave's nights follow those of all smaller waves.
    """
    alone = hours_for(F.col("bytes"), F.col("items"), F.col("BytesPerHour"), F.col("ItemsPerHour"))
    rated = (copies.join(rates.select("Server", "BytesPerHour", "ItemsPerHour"), "Server").withColumn("hours", alone)
             .where(F.col("hours").isNotNull()).groupBy("_uk")
             .agg(F.max("hours").alias("hours"), F.collect_list(F.struct("Server", "BytesPerHour", "ItemsPerHour", "bytes", "items")).alias("copies")))
    none = F.array().cast(rated.schema["copies"].dataType)
    queue = (members.join(rated, "_uk", "left").select("Wave", "_uk", F.coalesce("copies", none).alias("copies"), "hours")
             .repartition("Wave").sortWithinPartitions("Wave", F.col("hours").desc_nulls_last(), "_uk"))
    return queue.mapInArrow(_first_nights(window), "Wave decimal(3,2), _uk string, night int, hours double")


def after_smaller_waves(nights: DataFrame) -> DataFrame:
    """Number each wave's nights from 1 on where those of the smaller waves end; there are at most 2,000 waves."""
    before = Window.orderBy("Wave").rowsBetween(Window.unboundedPreceding, -1)
    lengths = nights.groupBy("Wave").agg(F.max("night").alias("nights"))
    return (nights.join(lengths.select("Wave", F.coalesce(F.sum("nights").over(before), F.lit(0)).alias("before")), "Wave")
            .select("Wave", "_uk", (F.col("night") + F.col("before")).cast("int").alias("night"), "hours"))
