"""Resumable end-to-end pipelines over raw dumps. Each stage reads the previous stage's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import curate, factorization, splitting
from footfall.models.als import AlsSettings
from footfall.operators.curation import CurationRules
from footfall.plans.stages import Stage, files_fingerprint, run_stages
from footfall.sources.files import join_path
from footfall.sources.reports import REPORTS_DIR


def _build_preparation_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    input_format: str,
    rules: CurationRules,
) -> list[Stage]:
    curated, split, encoded = (
        join_path(output_dir, n) for n in ("curated", "split", "encoded")
    )
    return [
        Stage(
            "curate",
            [
                *curate.curated_paths(curated),
                join_path(curated, REPORTS_DIR, "retention"),
            ],
            partial(curate.curate, spark, input_dir, curated, input_format, rules),
        ),
        Stage(
            "split",
            splitting.split_csv_paths(split),
            partial(splitting.split, spark, curated, split),
        ),
        Stage(
            "encode",
            splitting.encoded_paths(encoded),
            partial(splitting.encode, spark, split, encoded),
        ),
    ]


def _read_triples(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(output_dir, "encoded", splitting.TRIPLES))


def raw_to_triples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    input_format: str = "json",
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Curate, split and encode raw dumps. A rerun resumes from the first incomplete stage."""
    stages = _build_preparation_stages(
        spark, input_dir, output_dir, input_format, rules
    )
    run_stages(
        spark, stages, (files_fingerprint(spark, input_dir), input_format, rules)
    )
    return _read_triples(spark, output_dir)


def raw_to_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    input_format: str = "json",
    rules: CurationRules = CurationRules(),
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Recommend the top 20 businesses per test user from raw dumps, using the original ids."""
    model_dir = join_path(output_dir, "model")
    factors, recs = (
        join_path(model_dir, n) for n in (factorization.FACTORS, factorization.LISTS)
    )

    def read_visits() -> DataFrame:
        return _read_triples(spark, output_dir).withColumnRenamed(
            "business_id", "item_id"
        )

    stages = [
        *_build_preparation_stages(spark, input_dir, output_dir, input_format, rules),
        Stage(
            "fit",
            [factors],
            lambda: factorization.write_factors(read_visits(), model_dir, settings),
            settings,
        ),
        Stage(
            "recommend",
            [recs, join_path(model_dir, REPORTS_DIR, factorization.TEST_METRICS)],
            lambda: factorization.write_lists(
                read_visits(), spark.read.parquet(factors), model_dir
            ),
            settings,
        ),
    ]
    run_stages(
        spark, stages, (files_fingerprint(spark, input_dir), input_format, rules)
    )
    return spark.read.parquet(recs).withColumnRenamed("item_id", "business_id")
