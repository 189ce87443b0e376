"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last only filter rows and preserve every input column.
Null text is treated as empty, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.llm import recipe
from spoolwatch.llm.exact_duplicates import drop_exact_duplicates
from spoolwatch.llm.near_duplicates import drop_near_duplicates
from spoolwatch.llm.packing import pack_pieces
from spoolwatch.llm.toxicity import drop_toxic
from spoolwatch.sources.storage import StoragePath, new_workspace_path
from spoolwatch.sources.tables import create_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on their labels in ``sf_dir``. Keep all if there are no labels."""
    return drop_toxic(docs, recipe.train_toxicity_model(docs, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the source, language and topic targets. Null is its own category."""
    return (
        recipe.mix_to_targets(recipe.build_mixing_profiles(docs))
        .filter("selected")
        .select("row.*")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    return pack_pieces(recipe.build_training_pieces(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    return resume(spark, sf_dir, new_workspace_path(spark, "corpus"))


def resume(spark: SparkSession, sf_dir: str, workspace: str) -> DataFrame:
    """Like :func:`run`, but use the given workspace and skip the stages already completed there.

    A stage is complete once its ``<name>.json`` marker records the input directory and output table. Every attempt
    writes a new table, so partial output is never read or overwritten. Raises ``ValueError`` if the workspace was
    started with a different input directory.
    """
    docs = recipe.read(spark, sf_dir, "documents")
    source = StoragePath(spark, sf_dir).uri()
    for name, stage in STAGES:
        marker_path = StoragePath(spark, workspace) / f"{name}.json"
        if not marker_path.exists():
            table = f"{name}-{uuid.uuid4().hex}"
            docs = create_table(stage(spark, docs, sf_dir), f"{workspace}/{table}")
            marker_path.write_json({"source": source, "table": table})
        elif (marker := marker_path.read_json())["source"] == source:
            docs = spark.read.parquet(f"{workspace}/{marker['table']}")
        else:
            raise ValueError(
                f"{workspace} holds the stages of {marker['source']}, not of {source}"
            )
    return docs
