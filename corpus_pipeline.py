"""From raw documents to encoded training text.

Documents pass through the stages in order: poor ones are rejected, recurring lines taken
out, near copies reduced to one, those with benchmark passages removed, and the rest encoded.
Each stage is a function of ``(spark, docs, source_dir)``; its result is written as Parquet and
read again as the next one's documents, so a lost executor never costs an earlier stage.

Every row is a document of its own, also if its ``doc_id`` is null or repeated.  Null and empty
texts are scored like others, and one of them stays at most, since they are equal.  Without labels
nothing is rejected, without benchmark items nothing is removed, and no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.llm.bpe import token_ids
from velodock.llm.decontamination import drop_contaminated
from velodock.llm.line_templates import drop_recurring_lines
from velodock.llm.quality import fit_quality_model
from velodock.llm.queries import GOOD_FROM, held_out, read_table
from velodock.llm.simhash import drop_near_copies
from velodock.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents of poor quality."""
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels").where(~held_out()))
    return docs.where(model.score(docs["text"]) >= GOOD_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take out lines that many documents share; ``whole_text`` keeps what those documents were."""
    return drop_recurring_lines(docs, whole="whole_text")


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    A copy has lost the passages it shares with its original, so whole texts are compared
    first, and then what is left of them.
    """
    first = drop_near_copies(docs, text=F.coalesce("whole_text", "text")).drop("whole_text")
    return drop_near_copies(first)


def drop_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that contain benchmark items."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode what is left: ``doc_id``, ``n_tokens`` and ``ids``."""
    return token_ids(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the encoded documents."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
