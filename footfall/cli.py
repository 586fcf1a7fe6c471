"""CLI for ``python -m footfall JOB ...``. Arguments are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from footfall.jobs import (
    comparison,
    curate,
    embeddings,
    end_to_end,
    export,
    factorization,
    graph_layers,
    graph_tables,
    history_scoring,
    history_training,
    ingest,
    link_prediction,
    search,
    splitting,
    streams,
    visit_tables,
)
from footfall.plans.checkpoints import clear_scratch
from footfall.queries.catalog import store_query
from footfall.session import build_session

JOBS: dict[str, Callable] = {
    "query": store_query,
    "curate": curate.curate,
    "split": splitting.split,
    "encode": splitting.encode,
    "export-knowledge-graph": splitting.export_knowledge_graph,
    "raw-to-triples": end_to_end.raw_to_triples,
    "raw-to-recommendations": end_to_end.raw_to_recommendations,
    "ingest-reviews": ingest.ingest_reviews,
    "ingest-visits": ingest.ingest_visits,
    "quarantine": ingest.quarantine_lines,
    "shard-feed": ingest.shard_feed,
    "load-records": ingest.load_records,
    "merge-feed": ingest.merge_feed,
    "refresh-curation": curate.refresh,
    "checkin-nodes": graph_tables.build_checkin_nodes,
    "checkin-edges": graph_tables.build_checkin_edges,
    "labelled-graph": graph_tables.build_labelled_graph,
    "rating-graph": graph_tables.build_rating_graph,
    "title-vectors": graph_tables.build_title_vectors,
    "covisitation": visit_tables.build_covisitation,
    "cold-start": visit_tables.export_cold_start,
    "sequence-examples": visit_tables.export_examples,
    "training-batches": visit_tables.export_batches,
    "als-recommend": factorization.recommend,
    "als-tune": factorization.tune,
    "als-fold-in": factorization.fold_in,
    "recommend-businesses": link_prediction.recommend_businesses,
    "recommend-titles": link_prediction.recommend_titles,
    "score-links": link_prediction.score_links,
    "graph-train": graph_layers.train,
    "graph-recommend": graph_layers.recommend,
    "graph-embed": graph_layers.embed_nodes,
    "graph-score-edges": graph_layers.score_edges,
    "history-export": history_training.export,
    "history-train": history_training.train,
    "history-tune": history_training.tune,
    "history-recommend": history_scoring.recommend,
    "history-evaluate": history_scoring.evaluate,
    "history-ablate": history_scoring.ablate,
    "compare-recommenders": comparison.compare,
    "embed-facts": embeddings.embed_facts,
    "embed-checkins": embeddings.embed_checkins,
    "complete-facts": search.complete_facts,
    "index-items": search.index_items,
    "search-items": search.search_items,
    "stream": streams.run_stream,
    "export-dumps": export.export_dumps,
    "export-checkins": export.export_checkins,
    "export-review-texts": export.export_review_texts,
    "export-visits": export.export_visits,
    "export-facts": export.export_facts,
    "export-catalog": export.export_catalog,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    arg_type = next(iter(typing.get_args(annotation)), annotation)
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=arg_type,
        default=default,
        nargs="+" if isinstance(default, tuple) else None,
        help="default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per settings dataclass field."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Check-in analytics on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> object:
    """Run the job selected by the parsed ``options``."""
    job, option_values, kwargs = JOBS[options.job], vars(options), {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                f.name: option_values[f.name]
                for f in dataclasses.fields(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            kwargs[parameter.name] = option_values[parameter.name]
    return job(spark, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in a session of its own. A missing input ends the program with a message."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        run_job(spark, options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"footfall {options.job}: {error}") from error
    finally:
        clear_scratch(spark)
        spark.stop()
