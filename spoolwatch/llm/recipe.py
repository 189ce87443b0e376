"""Production parameters for the corpus jobs, and steps shared by the named queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spoolwatch.llm.mixing import Marginal, sample_mixture, text_profile
from spoolwatch.llm.packing import tokenize_and_split
from spoolwatch.llm.rows import wrap_in_struct
from spoolwatch.llm.subword_bag import SubwordModel
from spoolwatch.llm.toxicity import train_toxicity
from spoolwatch.llm.vocabularies import vocabulary_path

# Keep half of the tokens. Downweight large sources and topics heavily, and large languages slightly.
MIX_TARGETS = {
    "topic": Marginal(exponent=0.5),
    "lang": Marginal(exponent=0.7),
    "source": Marginal(exponent=0.5),
}
MIX_BUDGET = 0.5

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out to evaluate the toxicity model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> SubwordModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return train_toxicity(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def build_mixing_profiles(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct, with its id and the columns that the mixing targets use."""
    wrapped_docs = wrap_in_struct(docs, profile=text_profile("text"))
    return wrapped_docs.select(
        "row",
        "row.doc_id",
        "row.source",
        "row.lang",
        "profile.topic",
        "profile.n_tokens",
    )


def mix_to_targets(profiles: DataFrame) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to each profile."""
    return sample_mixture(profiles, MIX_TARGETS, budget=MIX_BUDGET)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split the token ids into pieces for sequence packing."""
    return tokenize_and_split(
        docs,
        vocabulary_path(PACKING_VOCABULARY),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
    )
