"""A daily report joined from two replicated tables, kept exact as changes of either arrive.

Both tables are stored as the last change of each row within each day, so the
state at the end of any day can be read again. What a link adds to the report
depends only on its own changes and on those of its post. Each batch therefore
looks at the posts that it touched, directly or through a link, and joins them
twice: as they were before the batch and as they are after it. The differences
are stored; their sums are the report. A late change corrects the days it belongs to.

    posts/, links/       keyed tables (see ``streaming.merge``)
    pieces/              changes whose transaction isn't whole yet
    sums/batch_id=N      what batch N adds to the report, per day and tag
    folded/covers=N      the sums of all batches up to N
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.times import DAY_MS
from changeloom.operators import transactions as tx
from changeloom.operators import versions as vr
from changeloom.operators.changelog import changelog_flatten
from changeloom.spec import POST_TAGS, POSTS
from changeloom.streaming import merge as mg
from changeloom.streaming import sinks
from changeloom.streaming.transactions import PLACE, completed_changes

POST_KEYS, POST_PAYLOAD = ["post_id", "day"], ["counter", "version", "seq", "deleted", "kafka_partition"]
LINK_KEYS, LINK_PAYLOAD = ["post_id", "tag_id", "day"], [*PLACE, "deleted"]
MEASURES = ["links", "live_posts", "counter_sum"]

_LINKS = T.StructType([T.StructField(c, T.LongType()) for c in ("post_id", "tag_id")] + [
    T.StructField("day", T.IntegerType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("lsn", T.LongType()), T.StructField("total_order", T.LongType()), T.StructField("deleted", T.IntegerType())])


@dataclass(frozen=True)
class TagTrend:
    """The report under ``root`` for ``days`` UTC days (some dozens at most) from ``first_day`` on."""

    root: str
    first_day: str
    days: int
    fold_every: int = 10

    def _in_days(self, rows: DataFrame, ms: Column) -> DataFrame:
        """Rows with the ``day`` of the report from which they count; later ones don't matter to it."""
        start = (date.fromisoformat(self.first_day) - date(1970, 1, 1)).days
        day = F.greatest(F.floor(ms / DAY_MS) - start, F.lit(0)).cast("int")
        return rows.filter(ms.isNotNull()).withColumn("day", day).filter(F.col("day") < self.days)

    def _posts(self, versions: DataFrame) -> DataFrame:
        rows = self._in_days(versions.withColumnRenamed("id", "post_id"), F.col("version"))
        return rows.select(*POST_KEYS, *POST_PAYLOAD)

    def _at_each_day(self, rows: DataFrame, keys: list[str], order: list[Column], state: Column, name: str) -> DataFrame:
        """``state`` of each key's last row by the end of each day, as columns ``name_0``, ``name_1``, ..."""
        ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], state.alias("state"))
        return rows.groupBy(*keys).agg(*[F.max(F.when(F.col("day") <= d, ranked))["state"].alias(f"{name}_{d}")
                                         for d in range(self.days)])

    def _measures(self, touched: DataFrame, upto: int, sign: int) -> DataFrame:
        """What the links of the touched posts add to each day and tag, after batch ``upto``."""
        spark = touched.sparkSession
        links = mg.read_merged(spark, f"{self.root}/links", LINK_KEYS, tx.touch_order(), LINK_PAYLOAD, upto=upto)
        posts = mg.read_merged(spark, f"{self.root}/posts", POST_KEYS, vr.winner_order(), POST_PAYLOAD, upto=upto)
        live = F.col("deleted") == 0
        links = self._at_each_day(links.join(touched, "post_id", "left_semi"), ["post_id", "tag_id"], tx.touch_order(),
                                  live, "linked")
        posts = self._at_each_day(posts.join(touched, "post_id", "left_semi"), ["post_id"], vr.winner_order(),
                                  F.when(live, F.coalesce("counter", F.lit(0))), "counter")
        each = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"linked_{d}").alias("linked"),
                                  F.col(f"counter_{d}").alias("counter")) for d in range(self.days)])
        return (links.join(posts, "post_id", "left").select("tag_id", F.inline(each)).filter("linked")
                .select("day", "tag_id", F.lit(sign).cast("bigint").alias("links"),
                        F.when(F.col("counter").isNotNull(), sign).otherwise(0).cast("bigint").alias("live_posts"),
                        (F.coalesce("counter", F.lit(0)) * sign).alias("counter_sum")))

    def _summed(self, rows: DataFrame) -> DataFrame:
        sums = rows.groupBy("day", "tag_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
        return sums.filter(" OR ".join(f"{m} <> 0" for m in MEASURES))

    def _sums(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """The report's sums after the last batch, or after batch ``upto``; None before the first."""
        covers = sinks.latest_numbered(spark, f"{self.root}/folded", "covers", below=None if upto is None else upto + 1)
        paths = [] if covers is None else [f"{self.root}/folded/covers={covers}"]
        paths += [f"{self.root}/sums/batch_id={n}" for n in sinks.committed_numbers(spark, f"{self.root}/sums", "batch_id")
                  if (covers is None or n > covers) and (upto is None or n <= upto)]
        return self._summed(spark.read.parquet(*paths)) if paths else None

    def maintain(self, stream: DataFrame, initial_posts: DataFrame, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
        """Keep the report from a stream with the changes of posts and links and the transaction marks.

        ``initial_posts`` are version rows from before the stream (see ``snapshot_versions``).
        """
        spark = stream.sparkSession
        mg.init_target(spark, self._posts(initial_posts), f"{self.root}/posts")
        mg.init_target(spark, spark.createDataFrame([], _LINKS), f"{self.root}/links")

        def run(batch: DataFrame, batch_id: int) -> None:
            changed = self._posts(vr.version_rows(changelog_flatten(batch.filter(F.col("topic") == POSTS.topic), POSTS), POSTS))
            mg.merge_batch(spark, changed, f"{self.root}/posts", batch_id, POST_KEYS, vr.winner_order(), POST_PAYLOAD,
                           self.fold_every)
            whole = completed_changes(batch, batch_id, POST_TAGS, f"{self.root}/pieces")
            linked = self._in_days(tx.touched_rows(whole, POST_TAGS, [*PLACE, "ended_ms"]), F.col("ended_ms"))
            mg.merge_batch(spark, linked.select(*LINK_KEYS, *LINK_PAYLOAD), f"{self.root}/links", batch_id, LINK_KEYS,
                           tx.touch_order(), LINK_PAYLOAD, self.fold_every)
            touched = spark.read.parquet(f"{self.root}/posts/changes/batch_id={batch_id}").select("post_id").union(
                spark.read.parquet(f"{self.root}/links/changes/batch_id={batch_id}").select("post_id")).distinct()
            difference = self._measures(touched, batch_id, 1).unionByName(self._measures(touched, batch_id - 1, -1))
            sinks.overwrite_batch(self._summed(difference), f"{self.root}/sums", batch_id)
            folded = f"{self.root}/folded/covers={batch_id}"
            if (batch_id + 1) % self.fold_every == 0 and not sinks.path_exists(spark, f"{folded}/_SUCCESS"):
                self._sums(spark, upto=batch_id).write.mode("overwrite").parquet(folded)

        writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per day and tag that had links at the end of that day."""
        day = F.date_add(F.lit(self.first_day).cast("date"), F.col("day"))
        return self._sums(spark).filter("links > 0").select(day.alias("day"), "tag_id", *MEASURES)
