"""Queries that run each corpus operator with production settings on a Parquet data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.chat import ChatTemplate, assemble_examples, format_turns
from footfall.llm.collocations.ranking import find_collocations
from footfall.llm.decontamination import flag_contamination
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.language import fit_languages, identify_languages
from footfall.llm.licenses.scan import scan_licenses
from footfall.llm.mixing import Mixture, plan_mix
from footfall.llm.near_dedup.detection import find_near_duplicates
from footfall.llm.packing.sequences import PackingConfig, list_pieces, pack_documents
from footfall.llm.pii.redaction import fit_pii, redact_pii
from footfall.llm.pii.synthetic import generate_synthetic_examples
from footfall.llm.repair.conversations import audit_repairs, repair_conversations
from footfall.llm.tables import read_corpus_table, read_documents
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.llm.urls import Rule, apply_url_rules, keyword_rules, rule_table

MIXTURE = Mixture(weights=(5, 2, 1), volume=1.0, max_epochs=3.0)
TOKENIZER = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=2, capacity=4096)

SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document, with sources weighted 5, 2, 1, 5, ..."""
    return plan_mix(read_documents(spark, data_dir), MIXTURE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from its site ``rule``, falling back to a ``keyword_rule``."""
    rules = rule_table(spark, [*SITE_RULES, *keyword_rules()])
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_keyword_rule = F.col("priority") < 0
    return apply_url_rules(pages, rules).select(
        "page_id",
        "host",
        "path",
        F.when(~is_keyword_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(is_keyword_rule, F.col("rule")).alias("keyword_rule"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the closest match for each."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(read_documents(spark, data_dir), benchmark)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training examples with loss flags."""
    return assemble_examples(
        format_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each conversation's turns and loss text, as parsed back from its formatted output."""
    return compute_chat_digests(read_corpus_table(spark, data_dir, "conversations"))


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute the ``chat_digests`` result for any DataFrame of turns."""
    examples = assemble_examples(format_turns(turns, template), turns_per_example=None)
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = examples.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": template.unescape(F.array_join(loss_texts, "")),
        }
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using an 85% Jaccard similarity threshold on 5-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the standard-format ones."""
    redacted = redact_pii(
        read_documents(spark, data_dir), fit_pii(generate_synthetic_examples(spark))
    )
    standard_spans = F.filter("spans", lambda span: span["standard"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(standard_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return redacted.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(standard_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_toxicity(
        docs.filter("NOT held_out"), read_corpus_table(spark, data_dir, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses found in each document, with their positions and wording differences."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "findings"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum.

    ``tokenizer_dir`` holds the tokenizer and defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = list_pieces(
        pack_documents(read_documents(spark, data_dir), tokenizer_path, PACKING)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's fault counts, minimum-cost edits and repaired-text digest."""
    return audit_repairs(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words with 100+ occurrences."""
    return find_collocations(read_documents(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
