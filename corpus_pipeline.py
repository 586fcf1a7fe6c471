"""Five-stage pipeline from raw documents to a training mix. Each stage feeds the next.

Per-document filtering runs first to reduce the input to the stages that compare documents.
Mixing runs last so that its targets are based on the data remaining in each source.

Every stage processes untruncated text, accepts nulls in any column, passes extra columns through
regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.exact_dedup import drop_exact_duplicates
from footfall.llm.mixing import mix_sources
from footfall.llm.near_dedup.detection import drop_near_duplicates
from footfall.llm.near_dedup.shingles import SimilarityRule
from footfall.llm.queries import MIXTURE
from footfall.llm.tables import read_corpus_table, read_documents
from footfall.llm.toxicity import drop_toxic, fit_toxicity
from footfall.plans.checkpoints import RollingCheckpoint


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples.

    Null or empty text contributes no toxicity signal. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the first of each group.

    Null text is treated as empty, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles).

    Documents with no words match nothing and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Documents with null or empty text are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. ``copy`` indexes repeats."""
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
