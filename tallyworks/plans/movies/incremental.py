"""Incrementally updated movie similarities that avoid recomputing pairs of existing ratings.

Scores are derived from additive sums, so the store holds each user's rating profiles and each
batch's deltas to the pair sums. A batch writes deltas only for the pairs it affects, and the
deltas are aggregated on read.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyworks.operators.joins import semi_join
from tallyworks.plans.movies.similarity import (
    PAIR_SUMS,
    compute_pair_sums,
    build_rating_profiles,
    score_pairs,
)
from tallyworks.sources.files import write_parquet
from tallyworks.sources.folders import Folder
from tallyworks.sources.growing import AppendOnlyTable
from tallyworks.sources.workspace import discarding_staged, stage

log = logging.getLogger(__name__)

PAIRS_PER_FILE = 5_000_000

_PAIR_KEY = ["movie1", "movie2"]
_DELTA_SCHEMA = "movie1 bigint, movie2 bigint, sum_xy double, sum_xx double, sum_yy double, num_pairs long"
_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_-]*"


class SimilarityStore:
    """Movie similarities for all ratings ingested so far, persisted in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._profiles = f"{folder}/profiles"
        self._markers = Folder(spark, f"{folder}/deliveries")
        self._gains = AppendOnlyTable(spark, f"{folder}/gains", _DELTA_SCHEMA)

    def add(self, batch_name: str, ratings: DataFrame) -> None:
        """Ingest a batch of ratings, skipping it if `batch_name` is already committed."""
        if not re.fullmatch(_NAME_PATTERN, batch_name):
            raise ValueError(
                f"a delivery's name must be fit to name a folder, not {batch_name!r}"
            )
        committed_batches = self.deliveries()
        if batch_name in committed_batches:
            log.warning(
                "Delivery %s is already counted in %s", batch_name, self._gains.folder
            )
            return
        new_profiles = write_parquet(
            build_rating_profiles(ratings), f"{self._profiles}/{batch_name}"
        )
        with discarding_staged(self._spark):
            deltas = (
                self._gains_from(new_profiles, committed_batches)
                if committed_batches
                else compute_pair_sums(new_profiles)
            )
            # An aborted batch keeps its number, but that number never gets a commit marker.
            batch_number = len(self._numbers("begun"))
            self._markers.write(f"begun-{batch_number}-{batch_name}", "")
            self._gains.append(batch_number, deltas)
        self._markers.write(f"counted-{batch_number}-{batch_name}", "")

    def deliveries(self) -> list[str]:
        """Return committed batch names, oldest first. Incomplete batches are excluded."""
        return list(self._numbers("counted").values())

    def pairs(self) -> DataFrame:
        """Return the `score` and `num_pairs` of every movie pair."""
        return score_pairs(
            _aggregate_deltas(self._counted(self._gains.read_numbered()))
        )

    def changes(self, batch_name: str) -> DataFrame:
        """Return the pairs affected by a batch, as of that batch, with their `old_num_pairs`."""
        batch_number = {
            name: number for number, name in self._numbers("counted").items()
        }[batch_name]
        if batch_number < max(self._numbers("compacted"), default=0):
            raise ValueError(f"compaction has merged delivery {batch_name} with others")
        deltas = self._counted(self._gains.read_numbered()).filter(
            col("added_in") <= batch_number
        )
        affected_deltas = deltas.join(
            deltas.filter(col("added_in") == batch_number), _PAIR_KEY, "semi"
        )
        old_num_pairs = F.sum(
            when(col("added_in") < batch_number, col("num_pairs")).otherwise(0)
        )
        return score_pairs(
            _aggregate_deltas(affected_deltas, old_num_pairs.alias("old_num_pairs")),
            "old_num_pairs",
        )

    def compact(self, rows_per_file: int = PAIRS_PER_FILE) -> None:
        """Merge the deltas of all batches except the latest to speed up reads."""
        if not (committed_batches := self._numbers("counted")):
            return
        latest_number = max(committed_batches)
        if latest_number not in self._numbers("compacted"):
            self._markers.write(
                f"compacted-{latest_number}-{committed_batches[latest_number]}", ""
            )

        def merge_older_deltas(deltas: DataFrame) -> DataFrame:
            older_deltas = self._counted(deltas).filter(col("added_in") < latest_number)
            merged_deltas = _aggregate_deltas(
                older_deltas, F.max("added_in").alias("added_in")
            )
            return merged_deltas.unionByName(
                deltas.filter(col("added_in") >= latest_number)
            )

        self._gains.compact(_PAIR_KEY, rows_per_file, merge_older_deltas)

    def _gains_from(
        self, new_profiles: DataFrame, committed_batches: list[str]
    ) -> DataFrame:
        profile_paths = [f"{self._profiles}/{name}" for name in committed_batches]
        existing_profiles = semi_join(
            self._spark.read.schema(new_profiles.schema).parquet(*profile_paths),
            new_profiles,
            "user_id",
        )
        profiles = new_profiles.withColumn("is_new", lit(True)).union(
            existing_profiles.withColumn("is_new", lit(False))
        )
        return compute_pair_sums(stage(profiles, "profiles"), involving=col("is_new"))

    def _counted(self, deltas: DataFrame) -> DataFrame:
        return deltas.filter(col("added_in").isin(list(self._numbers("counted"))))

    def _numbers(self, state: str) -> dict[int, str]:
        """Map batch numbers to names for the batches that have a marker for `state`."""
        matches = (
            re.fullmatch(rf"{state}-(\d+)-({_NAME_PATTERN})", marker)
            for marker in self._markers.names()
        )
        return dict(sorted((int(match[1]), match[2]) for match in matches if match))


def _aggregate_deltas(deltas: DataFrame, *extra_aggs: Column) -> DataFrame:
    return deltas.groupBy(_PAIR_KEY).agg(
        *[F.sum(name).alias(name) for name in PAIR_SUMS], *extra_aggs
    )
