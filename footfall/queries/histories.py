"""Queries for visit histories, training examples and the history-based recommender."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.randomness import DEFAULT_SEED
from footfall.jobs import export, history_scoring, history_training, visit_tables
from footfall.models.history import encoders, inputs, scoring, self_attention
from footfall.models.layers import load_layers
from footfall.operators import histories, sampling
from footfall.operators.covisitation import covisitation_degrees
from footfall.plans.checkpoints import checkpoint, scratch_folder
from footfall.queries.inputs import get_dataset_name, load_visits
from footfall.sources.tables import read_table


def _get_item_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return covisitation_degrees(histories.known_visits(load_visits(spark, data_dir)))


def _get_embedded_entries(
    spark: SparkSession, data_dir: str, degrees: DataFrame | None = None
) -> DataFrame:
    item_vectors = read_table(spark, data_dir, "item_vectors")
    return inputs.embedded_entries(load_visits(spark, data_dir), item_vectors, degrees)


def _load_layers(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    layers = load_layers(read_table(spark, data_dir, "layer_weights"), names)
    return tuple(layers[name] for name in names)


def _get_packed_histories(
    spark: SparkSession, data_dir: str, degrees: DataFrame | None = None
) -> DataFrame:
    return inputs.pack_histories(_get_embedded_entries(spark, data_dir, degrees))


def _encode_histories(
    packed_histories: DataFrame, encoder: inputs.Encoder
) -> DataFrame:
    user_vectors = inputs.encode_histories(packed_histories, encoder)
    return user_vectors.selectExpr("user_id", "posexplode(vec) AS (dim, value)")


def history_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's history length and the number of users with that length."""
    return histories.history_length_distribution(load_visits(spark, data_dir))


def cold_start_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the test visits of the 15% of users with the shortest histories."""
    source_dir = export.export_visits(spark, data_dir, scratch_folder(spark, "triples"))
    return visit_tables.export_cold_start(
        spark, source_dir, scratch_folder(spark, "cold-start")
    )


def user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits into ordered item and count sequences per user and split."""
    return histories.user_sequences(load_visits(spark, data_dir))


def user_sequence_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate user sequences into rows of at most 700 entries to bound the row size."""
    return histories.user_sequence_pages(load_visits(spark, data_dir))


def padded_sequence_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fixed-length training and evaluation examples, with masks, for a sequence model."""
    return visit_tables.export_examples(
        spark, data_dir, scratch_folder(spark, "examples")
    )


def training_batches(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign users to batches of 32, reshuffling for each of 30 epochs."""
    return visit_tables.export_batches(
        spark, data_dir, scratch_folder(spark, "batches"), seed=seed
    )


def sample_training_visits(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a seeded uniform sample of exactly 100 visits from the train and validation splits."""
    visits = histories.known_visits(load_visits(spark, data_dir))
    return sampling.sample_rows(visits, "line_no", 100, seed)


def soft_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label-smoothed training targets for each user's history and label items."""
    return histories.soft_targets(load_visits(spark, data_dir))


def history_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted graph per user, with one node for each history position."""
    entries = histories.history_entries(load_visits(spark, data_dir))
    return histories.history_subgraph(
        entries, checkpoint(_get_item_degrees(spark, data_dir))
    )


def history_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user embeddings by mean-pooling the item embeddings in each history."""
    return inputs.mean_pool(_get_embedded_entries(spark, data_dir))


def history_graph_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user embeddings with two chained graph-convolution heads over each history."""
    packed_histories = _get_packed_histories(
        spark, data_dir, _get_item_degrees(spark, data_dir)
    )
    return _encode_histories(
        packed_histories,
        encoders.GraphEncoder(_load_layers(spark, data_dir, scoring.HEAD_LAYERS)),
    )


def history_attention_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user embeddings with each visit attending to subsequent visits."""
    return _encode_histories(
        _get_packed_histories(spark, data_dir), encoders.AttentionEncoder()
    )


def history_convolution_vectors(
    spark: SparkSession, data_dir: str, encoder: inputs.Encoder | None = None
) -> DataFrame:
    """Embed users with ``encoder``, by default the supplied convolution over padded histories."""
    if encoder is None:
        encoder = encoders.ConvolutionEncoder(
            *_load_layers(spark, data_dir, scoring.CONVOLUTION_LAYERS)
        )
    return _encode_histories(_get_packed_histories(spark, data_dir), encoder)


def neural_sequence_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a self-attention encoder on next-visit prediction and return the user embeddings."""
    packed_histories = checkpoint(_get_packed_histories(spark, data_dir))
    encoder, _ = self_attention.fit_self_attention(packed_histories)
    return _encode_histories(packed_histories, encoder)


def history_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 20 items per user by fusing the supplied history model's four branches."""
    source_dir = export.export_visits(spark, data_dir, scratch_folder(spark, "triples"))
    return history_scoring.recommend(
        spark, source_dir, data_dir, scratch_folder(spark, "lists")
    )


def history_evaluation(
    spark: SparkSession, data_dir: str, encoder: str = "graph", ablation: str = "full"
) -> DataFrame:
    """Compute the supplied model's ranking metrics at four cutoffs for all and cold-start users."""
    output_dir = scratch_folder(spark, "evaluation")
    return history_scoring.evaluate_model(
        load_visits(spark, data_dir),
        data_dir,
        output_dir,
        get_dataset_name(data_dir),
        encoder,
        ablation,
    )


def history_ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplied model with six variants that each ablate one component."""
    return history_scoring.ablation_report(load_visits(spark, data_dir), data_dir)


def history_architecture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the supplied model by graph layers and heads, with and without its match branch."""
    return history_scoring.architecture_report(load_visits(spark, data_dir), data_dir)


def history_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a history model to convergence and return its top 20 items per user."""
    output_dir = scratch_folder(spark, "model")
    return history_training.fit_model(
        load_visits(spark, data_dir), output_dir, get_dataset_name(data_dir)
    )


def history_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 1,024-dimensional history model to convergence and export all its parameters."""
    output_dir = scratch_folder(spark, "model")
    dataset = get_dataset_name(data_dir)
    return history_training.export_model(
        load_visits(spark, data_dir), output_dir, dataset
    )


def history_model_tuning(
    spark: SparkSession, data_dir: str, trials: int = 100
) -> DataFrame:
    """Tune the two soft-target weights and return one row per trial with its metrics at k=5.

    All trials use the model from ``history_model_training`` and train in the same Spark jobs.
    """
    output_dir = scratch_folder(spark, "search")
    dataset = get_dataset_name(data_dir)
    return history_training.search_targets(
        load_visits(spark, data_dir),
        output_dir,
        dataset,
        trials,
        parallel_trials=trials,
    )
