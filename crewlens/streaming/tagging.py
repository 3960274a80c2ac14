"""Tag incoming issues with a pretrained classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewlens.functions.expressions import is_non_empty
from crewlens.models.skill_model import SkillModel
from crewlens.operators.issues import FEED_REVISION, flatten_issues, unpack_feed
from crewlens.runtime.scratch import materialize
from crewlens.runtime.skew import latest_per_key
from crewlens.schemas import Table
from crewlens.sources.store import Store
from crewlens.streaming.batches import for_each_batch

ISSUE_TAGS = Table(
    "issue_tags",
    {"issue_key": "string", "delivery_id": "bigint", "predicted": "array<string>"},
    key=("issue_key",),
)


def tag_updates(feed: DataFrame, model: SkillModel, store: Store) -> DataStreamWriter:
    """Maintain ``ISSUE_TAGS``, scoring only deliveries newer than the issue's last tagged one."""

    def tag_batch(batch: DataFrame) -> None:
        valid_issues = unpack_feed(batch).filter(is_non_empty("issue_key"))
        latest = latest_per_key(valid_issues, ["issue_key"], FEED_REVISION)
        existing = (
            store.read(ISSUE_TAGS)
            .join(latest.select("issue_key"), "issue_key", "left_semi")
            .select("issue_key", F.col("delivery_id").alias("tagged_id"))
        )
        is_newer = F.col("tagged_id").isNull() | (
            F.col("tagged_id") < F.col("delivery_id")
        )
        updates = flatten_issues(
            latest.join(existing, "issue_key", "left").filter(is_newer)
        )
        texts = materialize(updates.select("issue_key", "delivery_id", "text"))
        store.upsert(ISSUE_TAGS, model.predict(texts, ["issue_key", "delivery_id"]))

    return for_each_batch(feed, tag_batch)
